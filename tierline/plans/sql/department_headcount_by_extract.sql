-- Distinct employees per extract date and department over the winning typed
-- line of each employee and extract date.
WITH emp AS (
  SELECT TRY_CAST(employee_id AS BIGINT) AS employee_id, TRY_CAST(department_id AS BIGINT) AS department_id,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_employee_feed
  WHERE employee_id IS NOT NULL
    AND regexp_full_match(employee_id, '[+-]?[0-9]+') AND TRY_CAST(employee_id AS BIGINT) IS NOT NULL
    AND (first_name IS NULL OR length(first_name) <= 20)
    AND (last_name IS NULL OR length(last_name) <= 25)
    AND (email IS NULL OR length(email) <= 25)
    AND (phone_number IS NULL OR length(phone_number) <= 20)
    AND (hire_date IS NULL OR (regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                               AND TRY_CAST(substr(hire_date, 1, 10) AS DATE) IS NOT NULL))
    AND (job_id IS NULL OR length(job_id) <= 10)
    AND (salary IS NULL OR (regexp_full_match(salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                            AND TRY_CAST(salary AS DECIMAL(8,2)) IS NOT NULL))
    AND (commission_pct IS NULL OR (regexp_full_match(commission_pct, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                                    AND TRY_CAST(commission_pct AS DECIMAL(2,2)) IS NOT NULL))
    AND (manager_id IS NULL OR (regexp_full_match(manager_id, '[+-]?[0-9]+')
                                AND TRY_CAST(manager_id AS BIGINT) IS NOT NULL))
    AND (department_id IS NULL OR (regexp_full_match(department_id, '[+-]?[0-9]+')
                                   AND TRY_CAST(department_id AS BIGINT) IS NOT NULL))
),
winners AS (
  SELECT * FROM emp QUALIFY row_number() OVER (
    PARTITION BY employee_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
)
SELECT extract_date, department_id, count(DISTINCT employee_id) AS headcount
FROM winners
GROUP BY extract_date, department_id

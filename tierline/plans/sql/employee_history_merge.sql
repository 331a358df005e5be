-- Type-2 history of employees: winning typed line per employee and extract
-- date; a new version whenever any tracked column differs NULL-safely from the
-- previous extract holding the employee; keys in (extract date, employee) order.
WITH typed AS (
  SELECT TRY_CAST(employee_id AS BIGINT) AS employee_id, first_name, last_name, email, phone_number,
         TRY_CAST(substr(hire_date, 1, 10) AS DATE) AS hire_date, job_id,
         TRY_CAST(salary AS DECIMAL(8,2)) AS salary, TRY_CAST(commission_pct AS DECIMAL(2,2)) AS commission_pct,
         TRY_CAST(manager_id AS BIGINT) AS manager_id, TRY_CAST(department_id AS BIGINT) AS department_id,
         md5(first_name || last_name || email || phone_number || substr(hire_date, 1, 10) || job_id || salary
             || commission_pct || manager_id || department_id) AS md5_hash,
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
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY employee_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(first_name, last_name, email, phone_number, hire_date, job_id, salary,
                         commission_pct, manager_id, department_id))
           OVER (PARTITION BY employee_id ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY employee_id ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared
  WHERE nth = 1
     OR prev IS DISTINCT FROM struct_pack(first_name, last_name, email, phone_number, hire_date, job_id, salary,
                                          commission_pct, manager_id, department_id)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY employee_id ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, employee_id) AS employee_key,
       employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, commission_pct,
       manager_id, department_id, md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

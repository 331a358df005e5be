-- Current employees joined to department, location, country, region and job.
-- A line counts only when every field types under its feed's rules; the
-- current line per key is the one of the latest extract date, then the
-- greatest (landed_at, src_file, src_row).
WITH emp AS (
  SELECT TRY_CAST(employee_id AS BIGINT) AS employee_id, job_id, TRY_CAST(manager_id AS BIGINT) AS manager_id,
         TRY_CAST(department_id AS BIGINT) AS department_id, first_name, last_name,
         TRY_CAST(salary AS DECIMAL(8,2)) AS salary, TRY_CAST(commission_pct AS DECIMAL(2,2)) AS commission_pct,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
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
emp_cur AS (
  SELECT * FROM emp QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
),
dept AS (
  SELECT TRY_CAST(department_id AS BIGINT) AS department_id, department_name,
         TRY_CAST(location_id AS BIGINT) AS location_id,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_departments_feed
  WHERE department_id IS NOT NULL
    AND regexp_full_match(department_id, '[+-]?[0-9]+') AND TRY_CAST(department_id AS BIGINT) IS NOT NULL
    AND (department_name IS NULL OR length(department_name) <= 30)
    AND (manager_id IS NULL OR (regexp_full_match(manager_id, '[+-]?[0-9]+')
                                AND TRY_CAST(manager_id AS BIGINT) IS NOT NULL))
    AND (location_id IS NULL OR (regexp_full_match(location_id, '[+-]?[0-9]+')
                                 AND TRY_CAST(location_id AS BIGINT) IS NOT NULL))
),
dept_cur AS (
  SELECT * FROM dept QUALIFY row_number() OVER (
    PARTITION BY department_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
),
loc AS (
  SELECT TRY_CAST(location_id AS BIGINT) AS location_id, city, state_province, country_id,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_locations_feed
  WHERE location_id IS NOT NULL
    AND regexp_full_match(location_id, '[+-]?[0-9]+') AND TRY_CAST(location_id AS BIGINT) IS NOT NULL
    AND (street_address IS NULL OR length(street_address) <= 40)
    AND (postal_code IS NULL OR length(postal_code) <= 12)
    AND (city IS NULL OR length(city) <= 30)
    AND (state_province IS NULL OR length(state_province) <= 25)
    AND (country_id IS NULL OR length(country_id) <= 2)
),
loc_cur AS (
  SELECT * FROM loc QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
),
ctry AS (
  SELECT country_id, country_name, TRY_CAST(region_id AS BIGINT) AS region_id,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_countries_feed
  WHERE country_id IS NOT NULL AND length(country_id) <= 2
    AND (country_name IS NULL OR length(country_name) <= 40)
    AND (region_id IS NULL OR (regexp_full_match(region_id, '[+-]?[0-9]+')
                               AND TRY_CAST(region_id AS BIGINT) IS NOT NULL))
),
ctry_cur AS (
  SELECT * FROM ctry QUALIFY row_number() OVER (
    PARTITION BY country_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
),
reg AS (
  SELECT TRY_CAST(region_id AS BIGINT) AS region_id, region_name,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_regions_feed
  WHERE region_id IS NOT NULL
    AND regexp_full_match(region_id, '[+-]?[0-9]+') AND TRY_CAST(region_id AS BIGINT) IS NOT NULL
    AND (region_name IS NULL OR length(region_name) <= 25)
),
reg_cur AS (
  SELECT * FROM reg QUALIFY row_number() OVER (
    PARTITION BY region_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
),
job AS (
  SELECT job_id, job_title,
         regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_jobs_feed
  WHERE job_id IS NOT NULL AND length(job_id) <= 10
    AND (job_title IS NULL OR length(job_title) <= 35)
    AND (min_salary IS NULL OR (regexp_full_match(min_salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                                AND TRY_CAST(min_salary AS DECIMAL(6,0)) IS NOT NULL))
    AND (max_salary IS NULL OR (regexp_full_match(max_salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                                AND TRY_CAST(max_salary AS DECIMAL(6,0)) IS NOT NULL))
),
job_cur AS (
  SELECT * FROM job QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1
)
SELECT e.employee_id, e.job_id, e.manager_id, e.department_id, d.location_id, l.country_id,
       e.first_name, e.last_name, e.salary, e.commission_pct, d.department_name, j.job_title,
       l.city, l.state_province, c.country_name, r.region_name
FROM emp_cur e
JOIN dept_cur d ON e.department_id = d.department_id
JOIN loc_cur l ON d.location_id = l.location_id
JOIN ctry_cur c ON l.country_id = c.country_id
JOIN reg_cur r ON c.region_id = r.region_id
JOIN job_cur j ON e.job_id = j.job_id

-- Inserts, updates and deletes of employees between consecutive extract dates,
-- over the raw text of the winning line per employee and extract date.
WITH lines AS (
  SELECT *, CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date
  FROM hr_employee_feed WHERE employee_id IS NOT NULL),
winners AS (
  SELECT * FROM lines QUALIFY row_number() OVER (
    PARTITION BY employee_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1),
dates AS (
  SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev_date
  FROM (SELECT DISTINCT extract_date FROM winners)),
cur AS (SELECT w.*, d.prev_date FROM winners w JOIN dates d USING (extract_date))
SELECT c.extract_date, c.employee_id,
       CASE WHEN p.employee_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type
FROM cur c LEFT JOIN winners p ON p.employee_id = c.employee_id AND p.extract_date = c.prev_date
WHERE p.employee_id IS NULL
   OR (c.first_name, c.last_name, c.email, c.phone_number, c.hire_date, c.job_id, c.salary,
       c.commission_pct, c.manager_id, c.department_id)
      IS DISTINCT FROM
      (p.first_name, p.last_name, p.email, p.phone_number, p.hire_date, p.job_id, p.salary,
       p.commission_pct, p.manager_id, p.department_id)
UNION ALL
SELECT d.extract_date, p.employee_id, 'DELETE'
FROM dates d JOIN winners p ON p.extract_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM winners c WHERE c.employee_id = p.employee_id AND c.extract_date = d.extract_date)

-- Type-2 history of job history: winning typed line per key and extract date;
-- a new version whenever a tracked column differs NULL-safely from the
-- previous extract holding the key;
-- surrogate keys in (extract date, business key) order.
WITH typed AS (
  SELECT TRY_CAST(employee_id AS BIGINT) AS employee_id, TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date, TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date, job_id, TRY_CAST(department_id AS BIGINT) AS department_id,
         md5(substr(start_date, 1, 10) || substr(end_date, 1, 10) || job_id || department_id) AS md5_hash,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_job_history_feed
  WHERE employee_id IS NOT NULL AND (regexp_full_match(employee_id, '[+-]?[0-9]+') AND TRY_CAST(employee_id AS BIGINT) IS NOT NULL)
    AND start_date IS NOT NULL AND (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND TRY_CAST(substr(start_date, 1, 10) AS DATE) IS NOT NULL)
    AND (end_date IS NULL OR (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND TRY_CAST(substr(end_date, 1, 10) AS DATE) IS NOT NULL))
    AND (job_id IS NULL OR length(job_id) <= 10)
    AND (department_id IS NULL OR (regexp_full_match(department_id, '[+-]?[0-9]+') AND TRY_CAST(department_id AS BIGINT) IS NOT NULL))
),
winners AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY employee_id, start_date, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(end_date, job_id, department_id)) OVER (PARTITION BY employee_id, start_date ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY employee_id, start_date ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared WHERE nth = 1 OR prev IS DISTINCT FROM struct_pack(end_date, job_id, department_id)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY employee_id, start_date ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, employee_id, start_date) AS job_history_key,
       employee_id, start_date, end_date, job_id, department_id,
       md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

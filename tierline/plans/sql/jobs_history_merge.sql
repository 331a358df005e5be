-- Type-2 history of jobs: winning typed line per key and extract date;
-- a new version whenever a tracked column differs NULL-safely from the
-- previous extract holding the key;
-- surrogate keys in (extract date, business key) order.
WITH typed AS (
  SELECT job_id, job_title, TRY_CAST(min_salary AS DECIMAL(6,0)) AS min_salary, TRY_CAST(max_salary AS DECIMAL(6,0)) AS max_salary,
         md5(job_title || min_salary || max_salary) AS md5_hash,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_jobs_feed
  WHERE job_id IS NOT NULL AND length(job_id) <= 10
    AND (job_title IS NULL OR length(job_title) <= 35)
    AND (min_salary IS NULL OR (regexp_full_match(min_salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(min_salary AS DECIMAL(6,0)) IS NOT NULL))
    AND (max_salary IS NULL OR (regexp_full_match(max_salary, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(max_salary AS DECIMAL(6,0)) IS NOT NULL))
),
winners AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY job_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(job_title, min_salary, max_salary)) OVER (PARTITION BY job_id ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY job_id ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared WHERE nth = 1 OR prev IS DISTINCT FROM struct_pack(job_title, min_salary, max_salary)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY job_id ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, job_id) AS job_key,
       job_id, job_title, min_salary, max_salary,
       md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

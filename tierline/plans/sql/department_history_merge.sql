-- Type-2 history of departments: winning typed line per key and extract date;
-- a new version whenever a tracked column differs NULL-safely from the
-- previous extract holding the key;
-- surrogate keys in (extract date, business key) order.
WITH typed AS (
  SELECT TRY_CAST(department_id AS BIGINT) AS department_id, department_name, TRY_CAST(manager_id AS BIGINT) AS manager_id, TRY_CAST(location_id AS BIGINT) AS location_id,
         md5(department_name || manager_id || location_id) AS md5_hash,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_departments_feed
  WHERE department_id IS NOT NULL AND (regexp_full_match(department_id, '[+-]?[0-9]+') AND TRY_CAST(department_id AS BIGINT) IS NOT NULL)
    AND (department_name IS NULL OR length(department_name) <= 30)
    AND (manager_id IS NULL OR (regexp_full_match(manager_id, '[+-]?[0-9]+') AND TRY_CAST(manager_id AS BIGINT) IS NOT NULL))
    AND (location_id IS NULL OR (regexp_full_match(location_id, '[+-]?[0-9]+') AND TRY_CAST(location_id AS BIGINT) IS NOT NULL))
),
winners AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY department_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(department_name, manager_id, location_id)) OVER (PARTITION BY department_id ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY department_id ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared WHERE nth = 1 OR prev IS DISTINCT FROM struct_pack(department_name, manager_id, location_id)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY department_id ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, department_id) AS department_key,
       department_id, department_name, manager_id, location_id,
       md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

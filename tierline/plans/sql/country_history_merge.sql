-- Type-2 history of countries: winning typed line per key and extract date;
-- a new version whenever a tracked column differs NULL-safely from the
-- previous extract holding the key;
-- surrogate keys in (extract date, business key) order.
WITH typed AS (
  SELECT country_id, country_name, TRY_CAST(region_id AS BIGINT) AS region_id,
         md5(country_name || region_id) AS md5_hash,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_countries_feed
  WHERE country_id IS NOT NULL AND length(country_id) <= 2
    AND (country_name IS NULL OR length(country_name) <= 40)
    AND (region_id IS NULL OR (regexp_full_match(region_id, '[+-]?[0-9]+') AND TRY_CAST(region_id AS BIGINT) IS NOT NULL))
),
winners AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY country_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(country_name, region_id)) OVER (PARTITION BY country_id ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY country_id ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared WHERE nth = 1 OR prev IS DISTINCT FROM struct_pack(country_name, region_id)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY country_id ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, country_id) AS country_key,
       country_id, country_name, region_id,
       md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

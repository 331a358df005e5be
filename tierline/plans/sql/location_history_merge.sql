-- Type-2 history of locations: winning typed line per key and extract date;
-- a new version whenever a tracked column differs NULL-safely from the
-- previous extract holding the key;
-- surrogate keys in (extract date, business key) order.
WITH typed AS (
  SELECT TRY_CAST(location_id AS BIGINT) AS location_id, street_address, postal_code, city, state_province, country_id,
         md5(street_address || postal_code || city || state_province || country_id) AS md5_hash,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         landed_at, src_file, src_row
  FROM hr_locations_feed
  WHERE location_id IS NOT NULL AND (regexp_full_match(location_id, '[+-]?[0-9]+') AND TRY_CAST(location_id AS BIGINT) IS NOT NULL)
    AND (street_address IS NULL OR length(street_address) <= 40)
    AND (postal_code IS NULL OR length(postal_code) <= 12)
    AND (city IS NULL OR length(city) <= 30)
    AND (state_province IS NULL OR length(state_province) <= 25)
    AND (country_id IS NULL OR length(country_id) <= 2)
),
winners AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY location_id, extract_date ORDER BY landed_at DESC, src_file DESC, src_row DESC) = 1
),
compared AS (
  SELECT *,
         lag(struct_pack(street_address, postal_code, city, state_province, country_id)) OVER (PARTITION BY location_id ORDER BY extract_date) AS prev,
         row_number() OVER (PARTITION BY location_id ORDER BY extract_date) AS nth
  FROM winners
),
starts AS (
  SELECT * FROM compared WHERE nth = 1 OR prev IS DISTINCT FROM struct_pack(street_address, postal_code, city, state_province, country_id)
),
versions AS (
  SELECT *, CAST(extract_date AS TIMESTAMP) AS start_ts,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY location_id ORDER BY extract_date) AS next_ts
  FROM starts
)
SELECT row_number() OVER (ORDER BY extract_date, location_id) AS location_key,
       location_id, street_address, postal_code, city, state_province, country_id,
       md5_hash, 'EDW' AS edw_updated_by,
       timezone('UTC', landed_at) AS edw_create_timestamp,
       coalesce(next_ts, timezone('UTC', landed_at)) AS edw_update_timestamp,
       start_ts AS edw_effective_start_date,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS edw_effective_end_date,
       CASE WHEN next_ts IS NULL THEN 'Y' ELSE 'N' END AS active_flag
FROM versions

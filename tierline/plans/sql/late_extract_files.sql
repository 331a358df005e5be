-- Files that landed after a file of a later extract date of the same feed.
WITH files AS (
  SELECT feed, src_file,
         CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date,
         min(landed_at) AS landed_at
  FROM (
    SELECT 'e' AS feed, src_file, landed_at FROM hr_employee_feed
    UNION ALL SELECT 'h', src_file, landed_at FROM hr_job_history_feed
    UNION ALL SELECT 'd', src_file, landed_at FROM hr_departments_feed
    UNION ALL SELECT 'l', src_file, landed_at FROM hr_locations_feed
    UNION ALL SELECT 'j', src_file, landed_at FROM hr_jobs_feed
    UNION ALL SELECT 'c', src_file, landed_at FROM hr_countries_feed
    UNION ALL SELECT 'r', src_file, landed_at FROM hr_regions_feed)
  GROUP BY feed, src_file)
SELECT f.src_file, f.extract_date, f.landed_at, count(DISTINCT g.extract_date) AS overtaken
FROM files f JOIN files g
  ON g.feed = f.feed AND g.extract_date > f.extract_date AND g.landed_at < f.landed_at
GROUP BY f.src_file, f.extract_date, f.landed_at

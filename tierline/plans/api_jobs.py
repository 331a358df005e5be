"""Jobs over recorded API responses (the ``user_pages`` table)."""

from __future__ import annotations

from tierline.session import table
from tierline.sources.rest import page_audit


def rest_page_audit(spark, data_dir):
    """Attempts, failures, final status and user count per page of the paged fetch."""
    return page_audit(table(spark, data_dir, "user_pages"))


PAGE_AUDIT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY request_id DESC) AS last_rank,
         row_number() OVER (PARTITION BY page, http_status = 200 ORDER BY request_id) AS ok_rank
  FROM user_pages),
firsts AS (
  SELECT page, body FROM ranked WHERE http_status = 200 AND ok_rank = 1)
SELECT r.page, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failed_attempts,
       max(CASE WHEN last_rank = 1 THEN http_status END) AS final_status,
       max(json_array_length(f.body)) AS users,
       max(json_array_length(f.body)) = 0 AS is_last
FROM ranked r LEFT JOIN firsts f USING (page)
GROUP BY r.page
"""

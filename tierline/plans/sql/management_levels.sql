-- Depth in the management hierarchy over each employee's latest raw line.
-- Level 0: no manager, an unknown manager or oneself; otherwise the manager's
-- level plus one.  Employees on or leading into a cycle never reach level 0.
WITH RECURSIVE
lines AS (
  SELECT *, CAST(regexp_extract(src_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS extract_date
  FROM hr_employee_feed WHERE employee_id IS NOT NULL),
snap AS (
  SELECT employee_id, manager_id FROM lines QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY extract_date DESC, landed_at DESC, src_file DESC, src_row DESC) = 1),
chain(employee_id, top_manager_id, level) AS (
  SELECT employee_id, employee_id, 0 FROM snap
  WHERE manager_id IS NULL OR manager_id = employee_id
     OR manager_id NOT IN (SELECT employee_id FROM snap)
  UNION ALL
  SELECT s.employee_id, c.top_manager_id, c.level + 1
  FROM snap s JOIN chain c ON s.manager_id = c.employee_id
  WHERE s.manager_id <> s.employee_id)
SELECT s.employee_id, s.manager_id, CAST(c.level AS INTEGER) AS level, c.top_manager_id
FROM snap s LEFT JOIN chain c USING (employee_id)

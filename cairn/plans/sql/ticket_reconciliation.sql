-- Best haulage-line candidate for each distinct weigh ticket.
WITH t AS (
  SELECT DISTINCT ticket_day, ticket_time, upper(regexp_replace(plate, '\s+', '', 'g')) AS plate, project_id,
         upper(regexp_replace(item, '\s+', '', 'g')) AS item, weight
  FROM weigh_tickets
), td AS (
  SELECT *, CASE WHEN regexp_matches(ticket_day, '^\d{2}\.\d{2}\.\d{4}$')
                 THEN CAST(try_strptime(ticket_day, '%d.%m.%Y') AS DATE) END AS d
  FROM t
), l AS (
  SELECT line_id, trim(project_number) AS project, upper(regexp_replace(article, '\s+', '', 'g')) AS article,
         upper(regexp_replace(plate, '\s+', '', 'g')) AS plate, work_date, quantity
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) AS rn FROM work_order_lines)
  WHERE rn = 1
), c AS (
  SELECT td.*, l.line_id, l.quantity, abs(coalesce(td.weight, 0) - coalesce(l.quantity, 0)) AS diff
  FROM td LEFT JOIN l ON l.project = CAST(td.project_id AS VARCHAR) AND l.article = td.item
                     AND l.plate = td.plate AND l.work_date = td.d
), r AS (
  SELECT *, row_number() OVER (
      PARTITION BY ticket_day, ticket_time, plate, project_id, item, weight
      ORDER BY CASE WHEN line_id IS NULL THEN 2 WHEN diff <= 0.01 THEN 0 ELSE 1 END, diff, line_id) AS rn
  FROM c
)
SELECT ticket_day, ticket_time, plate, project_id, item, weight, line_id, quantity,
       CASE WHEN line_id IS NOT NULL THEN CAST(diff AS DECIMAL(20, 4)) END AS difference,
       CASE WHEN line_id IS NULL THEN 'Not found' WHEN diff <= 0.01 THEN 'Matched' ELSE 'Mismatched' END AS status
FROM r WHERE rn = 1

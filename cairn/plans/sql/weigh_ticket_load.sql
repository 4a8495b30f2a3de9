-- Typed weigh tickets with the first failing rule as reject reason.
WITH t AS (
  SELECT source_file, sheet_row, entered_at,
         CASE WHEN regexp_matches(trim(ticket_day), '^\d{2}\.\d{2}\.\d{4}$')
              THEN CAST(try_strptime(trim(ticket_day), '%d.%m.%Y') AS DATE) END AS ticket_date,
         CASE WHEN regexp_matches(ticket_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$') THEN ticket_time END AS ticket_time,
         nullif(trim(plate), '') AS plate, project_id, nullif(trim(item), '') AS item, weight
  FROM weigh_tickets
)
SELECT *, CASE WHEN ticket_date IS NULL THEN 'bad_date' WHEN project_id IS NULL THEN 'missing_project'
               WHEN item IS NULL THEN 'missing_item' WHEN weight IS NULL THEN 'missing_weight' END AS reject_reason
FROM t

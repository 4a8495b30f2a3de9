-- Stretches in which two or more payroll records of an employee run at once: the joined overlaps of all pairs.
WITH cur AS (
  SELECT * FROM payroll_lines QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC,
         try_cast(modified_at AS TIMESTAMPTZ) DESC NULLS LAST, modified_at DESC NULLS LAST) = 1
), zoned AS (
  SELECT record_id, trim(employee_number) AS employee_number,
         CASE WHEN regexp_matches(start_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN start_time ELSE start_time || 'Z' END AS s,
         CASE WHEN regexp_matches(stop_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN stop_time ELSE stop_time || 'Z' END AS e
  FROM cur WHERE is_deleted IS DISTINCT FROM true AND trim(employee_number) <> ''
), r AS (
  SELECT record_id, employee_number, try_cast(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS s, try_cast(e AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS e FROM zoned
), v AS (SELECT * FROM r WHERE e > s),
doubled AS (
  SELECT a.employee_number, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
  FROM v a JOIN v b ON a.employee_number = b.employee_number AND a.record_id < b.record_id AND a.s < b.e AND b.s < a.e
), begun AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY employee_number ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new
  FROM doubled
), runs AS (SELECT *, sum(new) OVER (PARTITION BY employee_number ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run FROM begun),
stretches AS (SELECT employee_number, min(s) AS started_at, max(e) AS ended_at FROM runs GROUP BY employee_number, run)
SELECT employee_number, started_at, ended_at, epoch_us(ended_at - started_at) / 60000000.0::DOUBLE AS minutes,
       count(*) AS records, string_agg(record_id, ',' ORDER BY record_id) AS record_ids
FROM stretches JOIN v USING (employee_number) WHERE v.s < ended_at AND v.e > started_at
GROUP BY ALL

-- Distinct cases per month, department and metric over the full month x department x metric grid.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY extracted_at DESC) AS rn FROM incidents)
  WHERE rn = 1
), u AS (
  SELECT upper(trim(x.external_id)) AS k, min(unit_id) AS unit_id
  FROM (SELECT unit_id, unnest(external_ids) AS x FROM org_units) WHERE x.source_id = 1 GROUP BY 1
), b AS (
  SELECT c.case_id, c.kpis, c.case_type.id AS tid, u.unit_id AS department_id,
         date_trunc('month', CASE WHEN regexp_matches(occurred, '^\d{2}/\d{2}/\d{4}$')
                                  THEN CAST(try_strptime(occurred, '%d/%m/%Y') AS DATE) END) AS month
  FROM c LEFT JOIN u ON u.k = upper(trim(c.department))
), kp AS (
  SELECT b.case_id, b.month, b.department_id, m.metric
  FROM b, (SELECT b2.case_id AS cid, unnest(b2.kpis).id AS kid FROM b b2) kk,
       (VALUES ('H1', '9025'), ('H2', '9024'), ('M1', '9178'), ('M2', '9177'), ('M3', '9176')) m(metric, id)
  WHERE kk.cid = b.case_id AND kk.kid = m.id
), ty AS (
  SELECT case_id, month, department_id, 'type_' || tid AS metric FROM b WHERE tid IN ('329', '331', '332', '333', '334')
), counts AS (
  SELECT CAST(month AS DATE) AS month, department_id, metric, count(DISTINCT case_id) AS cases
  FROM (SELECT * FROM kp UNION ALL SELECT * FROM ty) WHERE month IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT CAST(m AS DATE) AS month, d.unit_id AS department_id, x.metric
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m),
       (SELECT unit_id FROM org_units WHERE level = 'department') d,
       (VALUES ('H1'), ('H2'), ('M1'), ('M2'), ('M3'), ('type_329'), ('type_331'), ('type_332'), ('type_333'), ('type_334')) x(metric)
)
SELECT coalesce(g.month, c.month) AS month, coalesce(g.department_id, c.department_id) AS department_id,
       coalesce(g.metric, c.metric) AS metric, coalesce(c.cases, 0) AS cases
FROM grid g FULL OUTER JOIN counts c ON g.month = c.month AND g.department_id = c.department_id AND g.metric = c.metric

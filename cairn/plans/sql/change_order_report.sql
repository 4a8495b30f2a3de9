-- Change orders by month with totals per year, per project and over all, each counted from the cases themselves.
WITH cases AS (
  SELECT nullif(trim(project_number), '') AS project_number, year(created_at) AS year, CAST(date_trunc('month', created_at) AS DATE) AS month,
         case_number, coalesce(nullif(trim(status), ''), 'Sent') = 'Sent' AS undecided,
         coalesce(total_amount, 0) AS total_amount, coalesce(accepted_amount, 0) AS accepted_amount,
         coalesce(declined_amount, 0) AS declined_amount, coalesce(unhandled_amount, 0) AS unhandled_amount
  FROM change_orders QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY modified_at DESC NULLS LAST, status NULLS FIRST) = 1
),
levels AS (
  SELECT 'month' AS level, project_number, year, month, * EXCLUDE (project_number, year, month) FROM cases
  UNION ALL SELECT 'year', project_number, year, NULL, * EXCLUDE (project_number, year, month) FROM cases
  UNION ALL SELECT 'project', project_number, NULL, NULL, * EXCLUDE (project_number, year, month) FROM cases
  UNION ALL SELECT 'all', NULL, NULL, NULL, * EXCLUDE (project_number, year, month) FROM cases
)
SELECT level, project_number, year, month, count(*) AS cases, sum(total_amount) AS total_amount, sum(accepted_amount) AS accepted_amount,
       sum(declined_amount) AS declined_amount, sum(unhandled_amount) AS unhandled_amount,
       string_agg(case_number, ', ' ORDER BY case_number) FILTER (undecided AND level = 'month') AS open_cases
FROM levels GROUP BY level, project_number, year, month

-- Open invoices by the week in which their customer usually pays, from the day of the last extract on.
WITH r AS (SELECT DISTINCT * FROM receivables),
one AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY transaction_number, sequence_number
                                             ORDER BY CASE WHEN feed = 'paid' THEN 0 ELSE 1 END, extract_date DESC) = 1
), paid AS (
  SELECT customer_id, CAST(pay_date AS DATE) - invoice_date AS days FROM one
  WHERE payment_period <> 0 AND CAST(pay_date AS DATE) <> DATE '9999-12-31'
), ranked AS (
  SELECT customer_id, days, row_number() OVER (PARTITION BY customer_id ORDER BY days) AS k, count(*) OVER (PARTITION BY customer_id) AS n,
         row_number() OVER (ORDER BY days) AS k_all, count(*) OVER () AS n_all
  FROM paid
), habit AS (SELECT customer_id, days FROM ranked WHERE k = (n + 1) // 2),
usual AS (SELECT days FROM ranked WHERE k_all = (n_all + 1) // 2),
due AS (
  SELECT upper(trim(currency)) AS currency, remaining_amount, extract_date,
         invoice_date + CAST(coalesce(habit.days, (SELECT days FROM usual)) AS INTEGER) AS expected
  FROM r LEFT JOIN habit USING (customer_id)
  WHERE feed = 'unpaid' AND extract_date = (SELECT max(extract_date) FROM r WHERE feed = 'unpaid')
)
SELECT CASE WHEN expected IS NOT NULL THEN CAST(date_trunc('week', greatest(expected, extract_date)) AS DATE) END AS week,
       currency, count(*) AS invoices, CAST(sum(remaining_amount) AS DECIMAL(20, 4)) AS amount
FROM due GROUP BY ALL

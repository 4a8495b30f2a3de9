-- One row per invoice line: the paid row if any, else the latest unpaid row.
WITH r AS (SELECT DISTINCT * FROM receivables),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_number, sequence_number
                                 ORDER BY CASE WHEN feed = 'paid' THEN 0 ELSE 1 END, extract_date DESC) AS rn
    FROM r) WHERE rn = 1
), c AS (
  SELECT *, CASE WHEN due_date <> DATE '1900-01-01' THEN due_date END AS due,
         CASE WHEN CAST(pay_date AS DATE) <> DATE '9999-12-31' THEN pay_date END AS pay
  FROM one
), f AS (
  SELECT *, coalesce(payment_period IS NOT NULL AND payment_period <> 0 AND pay IS NOT NULL, false) AS paid FROM c
)
SELECT transaction_number, sequence_number, customer_id, invoice_date, due AS due_date, amount, remaining_amount,
       paid AS is_paid, CASE WHEN paid THEN CAST(pay AS DATE) END AS paid_on,
       CASE WHEN paid THEN CAST(CAST(pay AS DATE) - invoice_date AS INTEGER) END AS days_to_pay
FROM f

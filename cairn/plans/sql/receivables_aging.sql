-- Open invoices of the last unpaid extract with days overdue and bucket.
WITH u AS (SELECT DISTINCT * FROM receivables WHERE feed = 'unpaid'),
lastx AS (SELECT max(extract_date) AS d FROM u),
l AS (
  SELECT u.*, CASE WHEN due_date <> DATE '1900-01-01' THEN due_date END AS due FROM u, lastx WHERE u.extract_date = lastx.d
)
SELECT transaction_number, sequence_number, customer_id, due AS due_date, amount, remaining_amount,
       upper(trim(currency)) AS currency, CAST((SELECT d FROM lastx) - due AS INTEGER) AS overdue_days,
       CASE WHEN (SELECT d FROM lastx) - due BETWEEN 1 AND 14 THEN '0–14 days'
            WHEN (SELECT d FROM lastx) - due BETWEEN 15 AND 30 THEN '15–30 days'
            WHEN (SELECT d FROM lastx) - due > 30 THEN 'Over 30 days' ELSE 'Not Overdue' END AS bucket
FROM l

-- Open-invoice history from full extracts; keys that leave an extract get a tombstone.
WITH u AS (
  SELECT DISTINCT transaction_number, sequence_number, extract_date, customer_id, invoice_date, due_date, payment_period,
         amount, remaining_amount, currency
  FROM receivables WHERE feed = 'unpaid'
), runs AS (SELECT DISTINCT extract_date AS d FROM u),
f AS (SELECT transaction_number, sequence_number, min(extract_date) AS first FROM u GROUP BY 1, 2),
g AS (
  SELECT f.transaction_number, f.sequence_number, runs.d, u.extract_date IS NOT NULL AS present,
         u.customer_id, u.invoice_date, u.due_date, u.payment_period, u.amount, u.remaining_amount, u.currency
  FROM f JOIN runs ON runs.d >= f.first
  LEFT JOIN u ON u.transaction_number = f.transaction_number AND u.sequence_number = f.sequence_number
             AND u.extract_date = runs.d
), l AS (
  SELECT *, lag(present) OVER w AS pp,
         lag(struct_pack(customer_id, invoice_date, due_date, payment_period, amount, remaining_amount, currency)) OVER w AS pc
  FROM g WINDOW w AS (PARTITION BY transaction_number, sequence_number ORDER BY d)
), ev AS (
  SELECT transaction_number, sequence_number,
    CASE WHEN present THEN customer_id ELSE pc.customer_id END AS customer_id,
    CASE WHEN present THEN invoice_date ELSE pc.invoice_date END AS invoice_date,
    CASE WHEN present THEN due_date ELSE pc.due_date END AS due_date,
    CASE WHEN present THEN payment_period ELSE pc.payment_period END AS payment_period,
    CASE WHEN present THEN amount ELSE pc.amount END AS amount,
    CASE WHEN present THEN remaining_amount ELSE pc.remaining_amount END AS remaining_amount,
    CASE WHEN present THEN currency ELSE pc.currency END AS currency,
    CAST(d AS TIMESTAMP) AS valid_from, NOT present AS is_deleted
  FROM l
  WHERE (present AND (pp IS NULL OR NOT pp OR struct_pack(customer_id, invoice_date, due_date, payment_period, amount,
                                                          remaining_amount, currency) IS DISTINCT FROM pc))
     OR (NOT present AND coalesce(pp, false))
)
SELECT transaction_number, sequence_number, customer_id, invoice_date, due_date, payment_period, amount, remaining_amount,
       currency, valid_from,
       lead(valid_from) OVER (PARTITION BY transaction_number, sequence_number ORDER BY valid_from) AS valid_to, is_deleted
FROM ev

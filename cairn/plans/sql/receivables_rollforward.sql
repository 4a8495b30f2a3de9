-- Movement of open invoices between successive unpaid extracts, per customer and currency.
WITH u AS (
  SELECT DISTINCT extract_date, customer_id, upper(trim(currency)) AS currency, transaction_number, sequence_number, remaining_amount AS open
  FROM receivables WHERE feed = 'unpaid'
), days AS (SELECT extract_date AS day, lag(extract_date) OVER (ORDER BY extract_date) AS before_day FROM (SELECT DISTINCT extract_date FROM u)),
later AS (SELECT u.* FROM u JOIN days ON extract_date = day WHERE before_day IS NOT NULL),
earlier AS (SELECT u.* REPLACE (day AS extract_date) FROM u JOIN days ON extract_date = before_day),
paid AS (
  SELECT DISTINCT transaction_number, sequence_number, true AS is_paid FROM (
    SELECT * FROM receivables QUALIFY row_number() OVER (PARTITION BY transaction_number, sequence_number
                                                         ORDER BY CASE WHEN feed = 'paid' THEN 0 ELSE 1 END, extract_date DESC) = 1)
  WHERE payment_period <> 0 AND CAST(pay_date AS DATE) <> DATE '9999-12-31'
), m AS (
  SELECT extract_date, customer_id, currency, e.open AS b, l.open AS a, is_paid
  FROM earlier e FULL JOIN later l USING (extract_date, customer_id, currency, transaction_number, sequence_number)
  LEFT JOIN paid USING (transaction_number, sequence_number)
)
SELECT extract_date, customer_id, currency,
       CAST(coalesce(sum(b), 0) AS DECIMAL(20, 4)) AS opening,
       CAST(coalesce(sum(a) FILTER (b IS NULL), 0) AS DECIMAL(20, 4)) AS added,
       CAST(coalesce(sum(a - b), 0) AS DECIMAL(20, 4)) AS changed,
       CAST(coalesce(sum(b) FILTER (a IS NULL AND is_paid), 0) AS DECIMAL(20, 4)) AS paid,
       CAST(coalesce(sum(b) FILTER (a IS NULL AND is_paid IS NULL), 0) AS DECIMAL(20, 4)) AS vanished,
       CAST(coalesce(sum(a), 0) AS DECIMAL(20, 4)) AS closing
FROM m GROUP BY ALL

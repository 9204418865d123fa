-- Weekly net spend per transaction currency.
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, transaction_currency_code,
  count(*) AS lines, sum(net_amount) AS total_net_amount
FROM curated
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2

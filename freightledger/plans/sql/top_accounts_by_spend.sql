-- The ten accounts with the highest net spend.
WITH per_account AS (
  SELECT account_number, sum(net_amount) AS total_net_amount,
    count(DISTINCT tracking_number) AS shipments
  FROM curated WHERE account_number IS NOT NULL
  GROUP BY account_number
  HAVING sum(net_amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_net_amount DESC, account_number) AS INTEGER) AS rank,
  account_number, total_net_amount, shipments
FROM per_account
ORDER BY rank
LIMIT 10

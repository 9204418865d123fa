-- Weekly net spend against the week exactly seven days earlier.
WITH weekly AS (
  SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
    sum(net_amount) AS total_net_amount
  FROM curated WHERE invoice_date IS NOT NULL GROUP BY 1
)
SELECT w.week_start, w.total_net_amount, p.total_net_amount AS previous_net_amount,
  w.total_net_amount - p.total_net_amount AS change,
  CASE WHEN p.total_net_amount = 0 THEN NULL
       ELSE CAST(w.total_net_amount - p.total_net_amount AS DOUBLE) / CAST(p.total_net_amount AS DOUBLE) END AS change_share
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - INTERVAL 7 DAY
ORDER BY w.week_start DESC

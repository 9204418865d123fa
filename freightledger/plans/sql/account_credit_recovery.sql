-- Charges, credits and the share credited back per account and invoice month.
WITH monthly AS (
  SELECT account_number, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
    sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges,
    sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
    count(*) FILTER (WHERE is_credit) AS credit_lines
  FROM curated WHERE invoice_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CASE WHEN total_charges = 0 THEN NULL
               ELSE -CAST(total_credits AS DOUBLE) / CAST(total_charges AS DOUBLE) END AS recovery_share
FROM monthly

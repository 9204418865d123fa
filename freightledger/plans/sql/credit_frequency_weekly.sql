-- Credit lines, credited shipments and credited amount per invoice week.
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
  count(*) AS lines,
  count(*) FILTER (WHERE is_credit) AS credit_lines,
  count(DISTINCT CASE WHEN is_credit THEN tracking_number END) AS credited_shipments,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS credit_amount,
  CAST(count(*) FILTER (WHERE is_credit) AS DOUBLE) / count(*) AS credit_share
FROM curated
WHERE invoice_date IS NOT NULL
GROUP BY 1
ORDER BY week_start DESC

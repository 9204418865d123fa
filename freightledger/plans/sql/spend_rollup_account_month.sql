-- Monthly spend per account, account subtotals and a grand total.
SELECT CAST(CASE grouping(account_number, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  account_number, month, count(*) AS lines, sum(net_amount) AS total_net_amount
FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month
      FROM curated WHERE invoice_date IS NOT NULL)
GROUP BY ROLLUP (account_number, month)

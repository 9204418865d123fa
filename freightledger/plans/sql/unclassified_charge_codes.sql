-- Charge codes that fall through to OTHER.
SELECT charge_category_code, charge_category_detail_code, charge_description_code,
  count(*) AS lines, sum(net_amount) AS total_net_amount,
  min(charge_description) AS example_description
FROM curated
WHERE charge_type = 'OTHER'
GROUP BY 1, 2, 3
ORDER BY lines DESC

SELECT 'deals_without_holidays' AS issue, count(*) AS rows FROM deal_info d
WHERE NOT EXISTS (SELECT 1 FROM loan_holiday h WHERE h.deal_rk = d.deal_rk)
UNION ALL
SELECT 'holidays_without_deals', count(*) FROM loan_holiday h
WHERE NOT EXISTS (SELECT 1 FROM deal_info d WHERE d.deal_rk = h.deal_rk)

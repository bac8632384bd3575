-- Balances of 2018-01-01 rolled from the opening rows: each valid version times
-- each opening row and each turnover row of its account (absent ones as NULL).
WITH
-- @typed_feeds
SELECT DATE '2018-01-01' AS on_date, a.account_rk,
       CAST(CASE a.char_type
                WHEN 'А' THEN coalesce(o.balance_out, 0) + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                WHEN 'П' THEN coalesce(o.balance_out, 0) - coalesce(t.debet_amount, 0) + coalesce(t.credit_amount, 0)
                ELSE 0 END AS DECIMAL(23,8)) AS balance_out,
       CAST(CASE a.char_type
                WHEN 'А' THEN coalesce(o.balance_out_rub, 0) + coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
                WHEN 'П' THEN coalesce(o.balance_out_rub, 0) - coalesce(t.debet_amount_rub, 0) + coalesce(t.credit_amount_rub, 0)
                ELSE 0 END AS DECIMAL(23,8)) AS balance_out_rub
FROM accounts a
LEFT JOIN opening o ON o.account_rk = a.account_rk
LEFT JOIN turnover t ON t.account_rk = a.account_rk AND t.on_date = DATE '2018-01-01'
WHERE DATE '2018-01-01' BETWEEN a.data_actual_date AND a.data_actual_end_date

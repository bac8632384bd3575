-- Daily balances over 2018-2019 by a recursive walk from day to day: each
-- run of consecutive valid days starts from the opening balance (when it
-- starts on 2018-01-01) or from 0, and each next day adds its signed turnover.
-- Accounts with two versions valid on one day, or two opening rows, are refused.
, account_days AS (
    SELECT s.d AS on_date, a.account_rk, a.char_type
    FROM span_days s JOIN accounts a ON s.d BETWEEN a.data_actual_date AND a.data_actual_end_date
),
refused AS (
    SELECT account_rk FROM account_days GROUP BY on_date, account_rk HAVING count(*) > 1
    UNION
    SELECT account_rk FROM opening GROUP BY account_rk HAVING count(*) > 1
),
days AS (
    SELECT d.on_date, d.account_rk, d.char_type,
           coalesce(t.debet_amount, 0) AS deb, coalesce(t.credit_amount, 0) AS cre,
           coalesce(t.debet_amount_rub, 0) AS deb_rub, coalesce(t.credit_amount_rub, 0) AS cre_rub
    FROM account_days d
    LEFT JOIN turnover t ON t.on_date = d.on_date AND t.account_rk = d.account_rk
    WHERE d.account_rk NOT IN (SELECT account_rk FROM refused)
),
walk AS (
    SELECT d.on_date, d.account_rk,
           CAST(CASE d.char_type
                    WHEN 'А' THEN coalesce(o.balance_out, 0) + d.deb - d.cre
                    WHEN 'П' THEN coalesce(o.balance_out, 0) - d.deb + d.cre
                    ELSE 0 END AS DECIMAL(23,8)) AS balance_out,
           CAST(CASE d.char_type
                    WHEN 'А' THEN coalesce(o.balance_out_rub, 0) + d.deb_rub - d.cre_rub
                    WHEN 'П' THEN coalesce(o.balance_out_rub, 0) - d.deb_rub + d.cre_rub
                    ELSE 0 END AS DECIMAL(23,8)) AS balance_out_rub
    FROM days d
    LEFT JOIN opening o ON o.account_rk = d.account_rk AND d.on_date = DATE '2018-01-01'
    WHERE NOT EXISTS (SELECT 1 FROM days p WHERE p.account_rk = d.account_rk
                                              AND p.on_date = d.on_date - INTERVAL 1 DAY)
    UNION ALL
    SELECT d.on_date, d.account_rk,
           CAST(CASE d.char_type
                    WHEN 'А' THEN w.balance_out + d.deb - d.cre
                    WHEN 'П' THEN w.balance_out - d.deb + d.cre
                    ELSE 0 END AS DECIMAL(23,8)),
           CAST(CASE d.char_type
                    WHEN 'А' THEN w.balance_out_rub + d.deb_rub - d.cre_rub
                    WHEN 'П' THEN w.balance_out_rub - d.deb_rub + d.cre_rub
                    ELSE 0 END AS DECIMAL(23,8))
    FROM walk w JOIN days d ON d.account_rk = w.account_rk AND d.on_date = w.on_date + INTERVAL 1 DAY
),
balance_rows AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub FROM opening
    UNION ALL
    SELECT on_date, account_rk, balance_out, balance_out_rub FROM walk
)

-- Form 101 for January 2018, each balance counted once: per account its latest
-- version overlapping the month, balances on the day before the month and on its
-- last day from the standard backfill, and the month's turnover.
WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
, months AS (
    SELECT CAST(m AS DATE) AS from_date, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS to_date
    FROM generate_series(DATE '2018-01-01', DATE '2018-01-01', INTERVAL 1 MONTH) AS g(m)
),
month_accounts AS (
    SELECT from_date, to_date, account_rk, substr(account_number, 1, 5) AS ledger_account,
           char_type AS characteristic, currency_code IN ('810', '643') AS is_rub
    FROM (SELECT m.from_date, m.to_date, a.*,
                 row_number() OVER (PARTITION BY m.from_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
          FROM months m JOIN accounts a
            ON a.data_actual_date <= m.to_date AND a.data_actual_end_date >= m.from_date)
    WHERE rn = 1
),
chapters AS (
    SELECT to_date, code, chapter FROM (
        SELECT m.to_date, CAST(c.ledger_account AS VARCHAR) AS code, c.chapter,
               row_number() OVER (PARTITION BY m.to_date, c.ledger_account ORDER BY c.start_date DESC) AS rn
        FROM months m JOIN chart c ON c.start_date <= m.to_date)
    WHERE rn = 1
),
per_account AS (
    SELECT m.*, c.chapter,
        (SELECT sum(balance_out_rub) FROM balance_rows b
          WHERE b.account_rk = m.account_rk AND b.on_date = m.from_date - INTERVAL 1 DAY) AS balance_in,
        (SELECT sum(balance_out_rub) FROM balance_rows b
          WHERE b.account_rk = m.account_rk AND b.on_date = m.to_date) AS balance_out,
        (SELECT sum(debet_amount_rub) FROM turnover t
          WHERE t.account_rk = m.account_rk AND t.on_date BETWEEN m.from_date AND m.to_date) AS turn_deb,
        (SELECT sum(credit_amount_rub) FROM turnover t
          WHERE t.account_rk = m.account_rk AND t.on_date BETWEEN m.from_date AND m.to_date) AS turn_cre
    FROM month_accounts m LEFT JOIN chapters c ON c.to_date = m.to_date AND c.code = m.ledger_account
),
sums AS (
    SELECT from_date, to_date, chapter, ledger_account, characteristic,
        sum(CASE WHEN is_rub THEN balance_in ELSE 0 END) AS balance_in_rub,
        sum(CASE WHEN NOT is_rub THEN balance_in ELSE 0 END) AS balance_in_val,
        sum(balance_in) AS balance_in_total,
        sum(CASE WHEN is_rub THEN turn_deb ELSE 0 END) AS turn_deb_rub,
        sum(CASE WHEN NOT is_rub THEN turn_deb ELSE 0 END) AS turn_deb_val,
        sum(turn_deb) AS turn_deb_total,
        sum(CASE WHEN is_rub THEN turn_cre ELSE 0 END) AS turn_cre_rub,
        sum(CASE WHEN NOT is_rub THEN turn_cre ELSE 0 END) AS turn_cre_val,
        sum(turn_cre) AS turn_cre_total,
        sum(CASE WHEN is_rub THEN balance_out ELSE 0 END) AS balance_out_rub,
        sum(CASE WHEN NOT is_rub THEN balance_out ELSE 0 END) AS balance_out_val,
        sum(balance_out) AS balance_out_total
    FROM per_account GROUP BY from_date, to_date, chapter, ledger_account, characteristic
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
    CAST(balance_in_rub AS DECIMAL(23,8)) AS balance_in_rub, CAST(round(balance_in_rub, 2) AS DECIMAL(23,8)) AS r_balance_in_rub,
    CAST(balance_in_val AS DECIMAL(23,8)) AS balance_in_val, CAST(round(balance_in_val, 2) AS DECIMAL(23,8)) AS r_balance_in_val,
    CAST(balance_in_total AS DECIMAL(23,8)) AS balance_in_total, CAST(round(balance_in_total, 2) AS DECIMAL(23,8)) AS r_balance_in_total,
    CAST(turn_deb_rub AS DECIMAL(23,8)) AS turn_deb_rub, CAST(round(turn_deb_rub, 2) AS DECIMAL(23,8)) AS r_turn_deb_rub,
    CAST(turn_deb_val AS DECIMAL(23,8)) AS turn_deb_val, CAST(round(turn_deb_val, 2) AS DECIMAL(23,8)) AS r_turn_deb_val,
    CAST(turn_deb_total AS DECIMAL(23,8)) AS turn_deb_total, CAST(round(turn_deb_total, 2) AS DECIMAL(23,8)) AS r_turn_deb_total,
    CAST(turn_cre_rub AS DECIMAL(23,8)) AS turn_cre_rub, CAST(round(turn_cre_rub, 2) AS DECIMAL(23,8)) AS r_turn_cre_rub,
    CAST(turn_cre_val AS DECIMAL(23,8)) AS turn_cre_val, CAST(round(turn_cre_val, 2) AS DECIMAL(23,8)) AS r_turn_cre_val,
    CAST(turn_cre_total AS DECIMAL(23,8)) AS turn_cre_total, CAST(round(turn_cre_total, 2) AS DECIMAL(23,8)) AS r_turn_cre_total,
    CAST(balance_out_rub AS DECIMAL(23,8)) AS balance_out_rub, CAST(round(balance_out_rub, 2) AS DECIMAL(23,8)) AS r_balance_out_rub,
    CAST(balance_out_val AS DECIMAL(23,8)) AS balance_out_val, CAST(round(balance_out_val, 2) AS DECIMAL(23,8)) AS r_balance_out_val,
    CAST(balance_out_total AS DECIMAL(23,8)) AS balance_out_total, CAST(round(balance_out_total, 2) AS DECIMAL(23,8)) AS r_balance_out_total
FROM sums

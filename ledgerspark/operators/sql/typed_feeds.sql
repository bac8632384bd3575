-- The six loads' typed tables, written directly in DuckDB SQL as an
-- independent statement of the load rules. Included by the other files.
parsed_postings AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE
            WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE
            WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE
        END AS oper_day
    FROM posting_feed
),
postings AS (
    SELECT oper_day AS oper_date, credit_account_rk, debet_account_rk AS debit_account_rk,
           CAST(credit_amount AS DECIMAL(19,4)) AS credit_amount,
           CAST(debet_amount AS DECIMAL(19,4)) AS debit_amount, feed_date
    FROM parsed_postings
    WHERE oper_day IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
),
parsed_balances AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE
            WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE
            WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE
        END AS on_day
    FROM balance_feed
),
balances AS (
    SELECT on_day AS on_date, account_rk, currency_rk, CAST(balance_out AS DECIMAL(19,4)) AS balance_out
    FROM (SELECT *, row_number() OVER (PARTITION BY on_day, account_rk ORDER BY line_no DESC) AS rn
          FROM parsed_balances WHERE on_day IS NOT NULL AND account_rk IS NOT NULL)
    WHERE rn = 1
),
accounts AS (
    SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
           currency_rk, currency_code
    FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY line_no DESC) AS rn
          FROM account_versions
          WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
            AND account_rk IS NOT NULL AND account_number IS NOT NULL AND char_type IS NOT NULL
            AND currency_rk IS NOT NULL AND currency_code IS NOT NULL
            AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 3)
    WHERE rn = 1
),
currencies AS (
    SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char
    FROM currency_ref
    WHERE coalesce(length(currency_code), 0) <= 3 AND coalesce(length(code_iso_char), 0) <= 3
),
rates AS (
    SELECT DISTINCT data_actual_date, data_actual_end_date, currency_rk,
           CAST(reduced_cource AS DECIMAL(18,8)) AS reduced_cource, code_iso_num
    FROM fx_rates
    WHERE coalesce(length(code_iso_num), 0) <= 3
),
chart AS (
    SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account,
           ledger1_account_name, ledger_account, ledger_account_name, characteristic, start_date, end_date
    FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY line_no DESC) AS rn
          FROM ledger_chart
          WHERE coalesce(length(chapter), 0) <= 1 AND coalesce(length(chapter_name), 0) <= 16
            AND coalesce(length(section_name), 0) <= 22 AND coalesce(length(subsection_name), 0) <= 21
            AND coalesce(length(ledger1_account_name), 0) <= 47
            AND coalesce(length(ledger_account_name), 0) <= 153
            AND coalesce(length(characteristic), 0) <= 1)
    WHERE rn = 1
),
-- January 2018 to December 2019 as one row per day.
span_days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '2018-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS g(d)
),
legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount AS credit, CAST(NULL AS DECIMAL(19,4)) AS debit
    FROM postings
    UNION ALL
    SELECT oper_date, debit_account_rk, CAST(NULL AS DECIMAL(19,4)), debit_amount
    FROM postings
),
converted_legs AS (
    SELECT l.on_date, l.account_rk, l.credit, l.debit,
           coalesce(r.reduced_cource, CAST(1 AS DECIMAL(18,8))) AS rate
    FROM legs l
    LEFT JOIN accounts a
      ON a.account_rk = l.account_rk AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN rates r
      ON r.currency_rk = a.currency_rk AND l.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE l.on_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
),
turnover AS (
    SELECT * FROM (
        SELECT on_date, account_rk,
               CAST(coalesce(sum(credit), 0) AS DECIMAL(23,8)) AS credit_amount,
               CAST(coalesce(sum(credit * rate), 0) AS DECIMAL(23,8)) AS credit_amount_rub,
               CAST(coalesce(sum(debit), 0) AS DECIMAL(23,8)) AS debet_amount,
               CAST(coalesce(sum(debit * rate), 0) AS DECIMAL(23,8)) AS debet_amount_rub
        FROM converted_legs GROUP BY on_date, account_rk)
    WHERE credit_amount <> 0 OR debet_amount <> 0
),
opening AS (
    SELECT b.on_date, b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out,
           CAST(b.balance_out * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(23,8))
               AS balance_out_rub
    FROM balances b
    LEFT JOIN accounts a
      ON a.account_rk = b.account_rk AND DATE '2017-12-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN rates r
      ON r.currency_rk = a.currency_rk AND DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE b.on_date = DATE '2017-12-31'
)

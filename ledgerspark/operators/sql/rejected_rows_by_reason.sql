-- Quarantined rows per feed and reason; one row counts under each reason it has.
WITH
-- @typed_feeds
, reasons AS (
    SELECT 'posting_feed' AS feed, 'bad_oper_date' AS reason FROM parsed_postings WHERE oper_day IS NULL
    UNION ALL SELECT 'posting_feed', 'null_credit_account_rk' FROM posting_feed WHERE credit_account_rk IS NULL
    UNION ALL SELECT 'posting_feed', 'null_debet_account_rk' FROM posting_feed WHERE debet_account_rk IS NULL
    UNION ALL SELECT 'balance_feed', 'bad_on_date' FROM parsed_balances WHERE on_day IS NULL
    UNION ALL SELECT 'balance_feed', 'null_account_rk' FROM balance_feed WHERE account_rk IS NULL
    UNION ALL SELECT 'account_versions', 'null_data_actual_date' FROM account_versions WHERE data_actual_date IS NULL
    UNION ALL SELECT 'account_versions', 'null_data_actual_end_date' FROM account_versions WHERE data_actual_end_date IS NULL
    UNION ALL SELECT 'account_versions', 'null_account_rk' FROM account_versions WHERE account_rk IS NULL
    UNION ALL SELECT 'account_versions', 'null_account_number' FROM account_versions WHERE account_number IS NULL
    UNION ALL SELECT 'account_versions', 'long_account_number' FROM account_versions WHERE length(account_number) > 20
    UNION ALL SELECT 'account_versions', 'null_char_type' FROM account_versions WHERE char_type IS NULL
    UNION ALL SELECT 'account_versions', 'long_char_type' FROM account_versions WHERE length(char_type) > 1
    UNION ALL SELECT 'account_versions', 'null_currency_rk' FROM account_versions WHERE currency_rk IS NULL
    UNION ALL SELECT 'account_versions', 'null_currency_code' FROM account_versions WHERE currency_code IS NULL
    UNION ALL SELECT 'account_versions', 'long_currency_code' FROM account_versions WHERE length(currency_code) > 3
    UNION ALL SELECT 'currency_ref', 'null_currency_rk' FROM currency_ref WHERE currency_rk IS NULL
    UNION ALL SELECT 'currency_ref', 'null_data_actual_date' FROM currency_ref WHERE data_actual_date IS NULL
    UNION ALL SELECT 'currency_ref', 'long_currency_code' FROM currency_ref WHERE length(currency_code) > 3
    UNION ALL SELECT 'currency_ref', 'long_code_iso_char' FROM currency_ref WHERE length(code_iso_char) > 3
    UNION ALL SELECT 'fx_rates', 'null_data_actual_date' FROM fx_rates WHERE data_actual_date IS NULL
    UNION ALL SELECT 'fx_rates', 'null_currency_rk' FROM fx_rates WHERE currency_rk IS NULL
    UNION ALL SELECT 'fx_rates', 'long_code_iso_num' FROM fx_rates WHERE length(code_iso_num) > 3
    UNION ALL SELECT 'ledger_chart', 'long_chapter' FROM ledger_chart WHERE length(chapter) > 1
    UNION ALL SELECT 'ledger_chart', 'long_chapter_name' FROM ledger_chart WHERE length(chapter_name) > 16
    UNION ALL SELECT 'ledger_chart', 'long_section_name' FROM ledger_chart WHERE length(section_name) > 22
    UNION ALL SELECT 'ledger_chart', 'long_subsection_name' FROM ledger_chart WHERE length(subsection_name) > 21
    UNION ALL SELECT 'ledger_chart', 'long_ledger1_account_name' FROM ledger_chart WHERE length(ledger1_account_name) > 47
    UNION ALL SELECT 'ledger_chart', 'null_ledger_account' FROM ledger_chart WHERE ledger_account IS NULL
    UNION ALL SELECT 'ledger_chart', 'long_ledger_account_name' FROM ledger_chart WHERE length(ledger_account_name) > 153
    UNION ALL SELECT 'ledger_chart', 'long_characteristic' FROM ledger_chart WHERE length(characteristic) > 1
    UNION ALL SELECT 'ledger_chart', 'null_start_date' FROM ledger_chart WHERE start_date IS NULL
)
SELECT feed, reason, count(*) AS rows FROM reasons GROUP BY feed, reason

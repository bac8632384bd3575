-- The posting table: accepted feed rows, repeats kept.
WITH
-- @typed_feeds
SELECT oper_date, credit_account_rk, debit_account_rk, credit_amount, debit_amount FROM postings

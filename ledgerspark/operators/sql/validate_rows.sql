-- Posting feed rows the load rejects, with all their reasons in order.
WITH
-- @typed_feeds
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_date,
       list_filter([CASE WHEN oper_day IS NULL THEN 'bad_oper_date' END,
                    CASE WHEN credit_account_rk IS NULL THEN 'null_credit_account_rk' END,
                    CASE WHEN debet_account_rk IS NULL THEN 'null_debet_account_rk' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM parsed_postings
WHERE oper_day IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL

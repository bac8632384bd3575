WITH
-- @typed_feeds
SELECT substr(account_number, 1, 5) AS ledger_account, count(DISTINCT account_rk) AS accounts
FROM accounts
WHERE substr(account_number, 1, 5) NOT IN (SELECT CAST(ledger_account AS VARCHAR) FROM chart)
GROUP BY 1

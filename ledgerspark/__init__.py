"""ledgerspark: a Spark-native bank ledger warehouse.

Loads and validates the ledger feeds, joins facts to date-versioned accounts
and exchange rates, builds the daily turnover and balance marts, rolls a month
up into the Form 101 trial balance, maintains the loan-holiday mart and
exchanges reports as CSV, with an audit trail for every job.

Pure transformations live in ``operators`` (DataFrame in, DataFrame out);
anything that writes lives in ``plans``.
"""

__version__ = "0.1.0"

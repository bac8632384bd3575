"""Declarative specs of the six ledger feeds and the typed tables they load.

A spec says, per column: the feed's column name, the table's column name, its
type, whether it is required (header present and value NOT NULL), whether it
arrives as date text, its length limit in characters, and the default for an
absent optional column. The loaders, the validator and the conformer are all
driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DateType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

from .functions.money import AMOUNT, MEASURE, RATE


@dataclass(frozen=True)
class Col:
    source: str                    # column name in the feed (case ignored)
    target: str                    # column name in the typed table
    dtype: DataType
    required: bool = False         # header must exist and value must be non-NULL
    date_text: bool = False        # arrives as text, parsed by the feed date rule
    max_len: int | None = None     # length limit in characters
    default: object = None         # value for an absent optional column
    header_required: bool = False  # header must exist even though NULL is allowed


@dataclass(frozen=True)
class FeedSpec:
    feed: str                      # raw feed table name
    table: str                     # typed table name in the warehouse
    label: str                     # short name used in load reports
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    order_by: str | None = None    # larger value = sent later, wins on upsert
    mode: str = "upsert"           # upsert | reload
    dedupe: bool = True            # collapse rows per key (False keeps repeats)
    extra: tuple[str, ...] = field(default=())  # feed columns kept for checks
    part_by: str | None = None     # key date by whose month an upserted table is kept in parts

    @property
    def targets(self) -> list[str]:
        return [c.target for c in self.columns]

    def schema(self) -> StructType:
        return StructType([StructField(c.target, c.dtype, not c.required)
                           for c in self.columns])


POSTINGS = FeedSpec(
    feed="posting_feed", table="ft_posting_f", label="postings",
    columns=(
        Col("oper_date", "oper_date", DateType(), required=True, date_text=True),
        Col("credit_account_rk", "credit_account_rk", LongType(), required=True),
        Col("debet_account_rk", "debit_account_rk", LongType(), required=True),
        Col("credit_amount", "credit_amount", AMOUNT, default=0),
        Col("debet_amount", "debit_amount", AMOUNT, default=0),
    ),
    mode="reload", dedupe=False, extra=("feed_date",),
)

BALANCES = FeedSpec(
    feed="balance_feed", table="ft_balance_f", label="balances",
    columns=(
        Col("on_date", "on_date", DateType(), required=True, date_text=True),
        Col("account_rk", "account_rk", LongType(), required=True),
        Col("currency_rk", "currency_rk", LongType()),
        Col("balance_out", "balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"), order_by="line_no", part_by="on_date",
)

ACCOUNTS = FeedSpec(
    feed="account_versions", table="md_account_d", label="accounts",
    columns=(
        Col("data_actual_date", "data_actual_date", DateType(), required=True),
        Col("data_actual_end_date", "data_actual_end_date", DateType(), required=True),
        Col("account_rk", "account_rk", LongType(), required=True),
        Col("account_number", "account_number", StringType(), required=True, max_len=20),
        Col("char_type", "char_type", StringType(), required=True, max_len=1),
        Col("currency_rk", "currency_rk", LongType(), required=True),
        Col("currency_code", "currency_code", StringType(), required=True, max_len=3),
    ),
    key=("data_actual_date", "account_rk"), order_by="line_no",
)

CURRENCIES = FeedSpec(
    feed="currency_ref", table="md_currency_d", label="currencies",
    columns=(
        Col("currency_rk", "currency_rk", LongType(), required=True),
        Col("data_actual_date", "data_actual_date", DateType(), required=True),
        Col("data_actual_end_date", "data_actual_end_date", DateType(), header_required=True),
        Col("currency_code", "currency_code", StringType(), max_len=3),
        Col("code_iso_char", "code_iso_char", StringType(), max_len=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = FeedSpec(
    feed="fx_rates", table="md_exchange_rate_d", label="exchange_rates",
    columns=(
        Col("data_actual_date", "data_actual_date", DateType(), required=True),
        Col("data_actual_end_date", "data_actual_end_date", DateType(), header_required=True),
        Col("currency_rk", "currency_rk", LongType(), required=True),
        Col("reduced_cource", "reduced_cource", RATE),
        Col("code_iso_num", "code_iso_num", StringType(), max_len=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

LEDGER_CHART = FeedSpec(
    feed="ledger_chart", table="md_ledger_account_s", label="ledger_chart",
    columns=(
        Col("chapter", "chapter", StringType(), max_len=1),
        Col("chapter_name", "chapter_name", StringType(), max_len=16),
        Col("section_number", "section_number", IntegerType()),
        Col("section_name", "section_name", StringType(), max_len=22),
        Col("subsection_name", "subsection_name", StringType(), max_len=21),
        Col("ledger1_account", "ledger1_account", IntegerType()),
        Col("ledger1_account_name", "ledger1_account_name", StringType(), max_len=47),
        Col("ledger_account", "ledger_account", IntegerType(), required=True),
        Col("ledger_account_name", "ledger_account_name", StringType(), max_len=153),
        Col("characteristic", "characteristic", StringType(), max_len=1),
        Col("start_date", "start_date", DateType(), required=True),
        Col("end_date", "end_date", DateType(), header_required=True),
    ),
    key=("ledger_account", "start_date"), order_by="line_no", mode="reload",
)

# The fixed load order of the nightly feed load.
FEEDS = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER_CHART)
FEEDS_BY_NAME = {s.feed: s for s in FEEDS}


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TURNOVER = _struct(("on_date", DateType()), ("account_rk", LongType()),
                   ("credit_amount", MEASURE), ("credit_amount_rub", MEASURE),
                   ("debet_amount", MEASURE), ("debet_amount_rub", MEASURE))

BALANCE = _struct(("on_date", DateType()), ("account_rk", LongType()),
                  ("balance_out", MEASURE), ("balance_out_rub", MEASURE))

F101_MEASURES = [f"{m}_{s}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                 for s in ("rub", "val", "total")]
F101_COLUMNS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"] + [
    c for m in F101_MEASURES for c in (m, f"r_{m}")]
F101 = _struct(("from_date", DateType()), ("to_date", DateType()),
               ("chapter", StringType()), ("ledger_account", StringType()),
               ("characteristic", StringType()),
               *[(c, MEASURE) for c in F101_COLUMNS[5:]])
F101_KEY = ("from_date", "ledger_account")

LOAN_HOLIDAY_INFO = _struct(
    ("deal_rk", LongType()), ("effective_from_date", DateType()),
    ("effective_to_date", DateType()), ("agreement_rk", LongType()),
    ("client_rk", LongType()), ("department_rk", LongType()),
    ("product_rk", LongType()), ("product_name", StringType()),
    ("deal_type_cd", StringType()), ("deal_start_date", DateType()),
    ("deal_name", StringType()), ("deal_number", StringType()),
    ("deal_sum", AMOUNT), ("loan_holiday_type_cd", StringType()),
    ("loan_holiday_start_date", DateType()), ("loan_holiday_finish_date", DateType()),
    ("loan_holiday_fact_finish_date", DateType()),
    ("loan_holiday_finish_flg", BooleanType()),
    ("loan_holiday_last_possible_date", DateType()))

AUDIT_EVENT = _struct(("run_id", StringType()), ("process_name", StringType()),
                      ("status", StringType()), ("event_time", TimestampType()),
                      ("rows_processed", LongType()), ("error_message", StringType()))

LOAD_LOG = _struct(("table_name", StringType()), ("load_date", TimestampType()),
                   ("records_loaded", LongType()))


def snapshot_tables() -> dict[str, StructType]:
    """Typed tables replaced or merged as a whole: the six feed tables, the
    loan-holiday mart and the keyed report copy."""
    out = {spec.table: spec.schema() for spec in FEEDS}
    out["loan_holiday_info"] = LOAN_HOLIDAY_INFO
    out["dm_f101_round_f_v2"] = F101
    return out


# Tables partitioned by the month of a date column, replaced period by period.
PERIOD_TABLES = {
    "dm_account_turnover_f": (TURNOVER, "on_date"),
    "dm_account_balance_f": (BALANCE, "on_date"),
    "dm_f101_round_f": (F101, "from_date"),
}

"""The loan-holiday (payment deferral) mart and its diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.temporal import intersect_validity, is_valid_on, open_end
from .joins import broadcast_if_small
from .tasks import dealt

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"
DEAL_COLUMNS = ["deal_rk", "effective_from_date", "effective_to_date", "agreement_rk",
                "client_rk", "department_rk", "product_rk", "deal_type_cd",
                "deal_start_date", "deal_name", "deal_num", "deal_sum"]
HOLIDAY_COLUMNS = ["deal_rk", "effective_from_date", "effective_to_date",
                   "loan_holiday_type_cd", "loan_holiday_start_date",
                   "loan_holiday_finish_date", "loan_holiday_fact_finish_date",
                   "loan_holiday_finish_flg", "loan_holiday_last_possible_date"]
MART_COLUMNS = ["deal_rk", "effective_from_date", "effective_to_date", "agreement_rk",
                "client_rk", "department_rk", "product_rk", "product_name", "deal_type_cd",
                "deal_start_date", "deal_name", "deal_number", "deal_sum",
                "loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
                "loan_holiday_fact_finish_date", "loan_holiday_finish_flg",
                "loan_holiday_last_possible_date"]


def current(df: DataFrame, as_of) -> DataFrame:
    """Rows valid on ``as_of``, a NULL end read as still valid."""
    return df.where(is_valid_on(F.lit(as_date(as_of)), "effective_from_date",
                                "effective_to_date", open_ended=True))


def _mart_row() -> list[Column]:
    """The mart's columns from a deal (``d_``) with its holiday (``h_``) and product (``p_``)."""
    frm, to = intersect_validity(*[[F.col(f"{side}_{c}") for side in "dhp"]
                                   for c in ("effective_from_date", "effective_to_date")])
    named = {"effective_from_date": frm, "effective_to_date": to, "deal_number": F.col("d_deal_num"),
             "product_name": F.col("p_product_name"), **{c: F.col(f"h_{c}") for c in HOLIDAY_COLUMNS[3:]}}
    return [named.get(c, F.col(f"d_{c}")).alias(c) for c in MART_COLUMNS]


def _assemble(deals: DataFrame, holidays: DataFrame, products: DataFrame,
              keys: list[str]) -> DataFrame:
    """Join current deals to current holidays and products on ``keys`` + the id."""
    d = deals.select(*keys, *[F.col(c).alias(f"d_{c}") for c in DEAL_COLUMNS])
    h = holidays.select(*[F.col(k).alias(f"h_{k}") for k in keys],
                        *[F.col(c).alias(f"h_{c}") for c in HOLIDAY_COLUMNS])
    p = broadcast_if_small(products.select(
        *[F.col(k).alias(f"p_{k}") for k in keys],
        F.col("product_rk").alias("p_product_rk"), F.col("product_name").alias("p_product_name"),
        F.col("effective_from_date").alias("p_effective_from_date"),
        F.col("effective_to_date").alias("p_effective_to_date")))
    hc = F.col("d_deal_rk") == F.col("h_deal_rk")
    pc = F.col("d_product_rk") == F.col("p_product_rk")
    for k in keys:
        hc = hc & (F.col(k) == F.col(f"h_{k}"))
        pc = pc & (F.col(k) == F.col(f"p_{k}"))
    j = d.join(h, hc, "left").join(p, pc, "left")
    return j.select(*keys, *_mart_row())


def loan_holiday_info(deals: DataFrame, holidays: DataFrame, products: DataFrame,
                      as_of) -> DataFrame:
    """Current deals with their current holidays and product.

    A deal without a current holiday or product keeps NULLs; several current
    holidays give several rows. The period is the intersection of the three
    validities (latest start, earliest end, NULL end read as open).
    """
    return _assemble(current(deals, as_of), current(holidays, as_of),
                     current(products, as_of), keys=[]).select(*MART_COLUMNS)


def _stamp(df: DataFrame, dates_col) -> DataFrame:
    """One copy of each row per snapshot date on which it is valid."""
    frm, to = F.col("effective_from_date"), open_end("effective_to_date")
    return df.withColumn("as_of", F.explode(F.filter(dates_col, lambda d: (frm <= d) & (d <= to))))


def loan_holiday_snapshots(deals: DataFrame, holidays: DataFrame, products: DataFrame,
                           dates) -> DataFrame:
    """The mart as it stood at each of ``dates``, stacked with an ``as_of`` column.

    Each source row is stamped with the snapshot dates on which it is valid
    (a bounded list), then the joins run once on ``(as_of, id)``. Stamped holidays are
    many times their stored size, by which they might be broadcast; they are merged.
    """
    dates_col = F.array(*[F.lit(as_date(d)) for d in dates])
    stamped = dealt(_stamp(deals, dates_col), "as_of", "deal_rk")
    out = _assemble(stamped, _stamp(holidays, dates_col).hint("merge"), _stamp(products, dates_col), keys=["as_of"])
    return out.select("as_of", *MART_COLUMNS)


def _with_gaps(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their validity as ``lo`` and ``hi``, and a row for each longest run of
    days on which the key has none; such a row has only the key and the run."""
    valid = rows.where(F.col(key).isNotNull()).withColumns(
        {"lo": F.col("effective_from_date"), "hi": open_end("effective_to_date")}).where("lo <= hi")
    before = Window.partitionBy(key).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.date_add(F.max("hi").over(before), 1), F.lit(FIRST_DAY).cast("date"))
    between = valid.select(key, free.alias("lo"), F.date_sub("lo", 1).alias("hi"))
    after = valid.groupBy(key).agg(F.max("hi").alias("last")).where(F.col("last") < F.lit(LAST_DAY).cast("date")).select(
        key, F.date_add("last", 1).alias("lo"), F.lit(LAST_DAY).cast("date").alias("hi"))
    return valid.unionByName(between.where("lo <= hi").unionByName(after), allowMissingColumns=True)


def loan_holiday_history(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """The mart of every day at once: its rows with the first and last day they stand in it.

    The rows of a day are those with ``valid_from <= day <= valid_to``. A deal's days
    without a holiday or a product are runs of their own, so each deal row simply meets
    all runs that it overlaps. Repeated source rows repeat their rows.
    """
    d = deals.select(*[F.col(c).alias(f"d_{c}") for c in DEAL_COLUMNS]).withColumns(
        {"valid_from": F.col("d_effective_from_date"), "valid_to": open_end("d_effective_to_date")}
    ).where("valid_from <= valid_to")
    h = _with_gaps(holidays.select(*HOLIDAY_COLUMNS), "deal_rk")
    p = _with_gaps(products.select("product_rk", "product_name", "effective_from_date", "effective_to_date"),
                   "product_rk")
    for side, rows, key in (("h", h, "deal_rk"), ("p", broadcast_if_small(p), "product_rk")):
        rows = rows.select(*[F.col(c).alias(f"{side}_{c}") for c in rows.columns])
        lo, hi = F.col(f"{side}_lo"), F.col(f"{side}_hi")
        meet = (F.col(f"d_{key}") == F.col(f"{side}_{key}")) & (lo <= F.col("valid_to")) & (hi >= F.col("valid_from"))
        d = d.join(rows, meet, "left").withColumns(
            {"valid_from": F.greatest("valid_from", lo), "valid_to": F.least("valid_to", hi)})
    return d.select("valid_from", "valid_to", *_mart_row())


def holiday_validity_pairs(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Common validity of each deal version and each holiday version of the deal."""
    d = deals.where(F.col("deal_rk").isNotNull()).select(
        "deal_rk", F.col("effective_from_date").alias("deal_from"),
        F.col("effective_to_date").alias("deal_to"))
    h = holidays.where(F.col("deal_rk").isNotNull()).select(
        F.col("deal_rk").alias("_h_rk"), F.col("effective_from_date").alias("holiday_from"),
        F.col("effective_to_date").alias("holiday_to"))
    j = d.join(h, d["deal_rk"] == h["_h_rk"])
    frm, to = intersect_validity([F.col("deal_from"), F.col("holiday_from")],
                                 [F.col("deal_to"), F.col("holiday_to")])
    return j.select("deal_rk", "deal_from", "holiday_from", frm.alias("from_date"),
                    to.alias("to_date")).withColumn("overlaps", F.col("from_date") <= F.col("to_date"))


def active_holidays_by_product(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("loan_holiday_type_cd").isNotNull())
            .groupBy("product_rk", "loan_holiday_type_cd")
            .agg(F.count_distinct("deal_rk").alias("deals"), F.count(F.lit(1)).alias("mart_rows")))


def deal_version_conflicts(deals: DataFrame, as_of) -> DataFrame:
    """Deals with two or more versions current at ``as_of``."""
    cur = current(deals, as_of).select(*DEAL_COLUMNS)
    per_row = cur.groupBy(*DEAL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("deal_rk")
            .agg(F.sum("n").alias("current_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("current_rows") >= 2))

"""Loading the six ledger feeds into typed warehouse tables.

Every load follows one pattern, driven by the feed's spec: fail before
writing if a required column is absent; quarantine the rows that break a
rule, each with all its reasons; write the accepted rows by the feed's mode
(full reload, or upsert on the key where the later line wins); audit
``STARTED`` and then ``SUCCESS`` with the accepted row count, or ``FAILED``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.feeds import latest_per_key, typed_rows
from ..operators.validate import rejected_rows
from ..schemas import FEEDS, POSTINGS, FeedSpec
from ..sources.conform import resolve
from ..sources.deliveries import delivered_files, read_delivery
from ..sources.raw import read_source
from .audit import AuditLog
from .warehouse import Warehouse, observed

# Typed tables whose files are sorted by a date column, so that Parquet
# row-group statistics let day-level recomputes skip the other days.
SORT_BY = {POSTINGS.table: "oper_date"}


@dataclass
class LoadResult:
    seq: int
    feed: str
    rows_accepted: int
    rows_rejected: int
    rows_written: int
    status: str
    error: str | None = None


def quarantine_table(spec: FeedSpec) -> str:
    return f"{spec.table}_rejected"


def rejected_deliveries(spec: FeedSpec) -> str:
    return f"{quarantine_table(spec)}_by_delivery"


def load_feed(warehouse: Warehouse, raw: DataFrame, spec: FeedSpec,
              audit: AuditLog | None = None, run_id: str | None = None,
              seq: int = 0, delivered_on: dt.date | None = None) -> LoadResult:
    """Load one feed into its typed table; returns what was accepted and written.

    Raises after auditing ``FAILED`` if the load cannot complete. Rejected rows replace
    those of the feed's last load; with ``delivered_on`` they join those of its other
    deliveries in a table of their own, each row as JSON.
    """
    audit = audit or AuditLog(warehouse)
    process = spec.table if delivered_on is None else f"{spec.table}:{delivered_on}"
    with audit.audited(process, run_id) as run:
        resolve(raw, spec)  # a missing required column fails before any write
        rej_obs, acc_obs = Observation(), Observation()
        rejected = rejected_rows(raw, spec).observe(rej_obs, F.count(F.lit(1)).alias("n"))
        if delivered_on is None:
            warehouse.overwrite(quarantine_table(spec), rejected)
        else:
            row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
            warehouse.append(rejected_deliveries(spec), rejected.select(
                F.lit(spec.feed).alias("feed"), F.lit(delivered_on).alias("delivered_on"), "reasons", row.alias("row")))
        keep = (spec.order_by,) if spec.order_by else ()
        accepted = typed_rows(raw, spec, keep=keep).observe(acc_obs, F.count(F.lit(1)).alias("n"))
        if spec.mode == "reload":
            content = (latest_per_key(accepted, spec.key, spec.order_by, spec.targets)
                       if spec.dedupe and spec.key else accepted.select(*spec.targets))
            warehouse.overwrite(spec.table, content, SORT_BY.get(spec.table))
        else:
            warehouse.upsert(spec.table, accepted.select(*spec.targets, *keep),
                             list(spec.key), spec.order_by, spec.part_by)
        run.rows = int(observed(acc_obs).get("n") or 0)
        written = warehouse.read(spec.table).count()
        return LoadResult(seq, spec.label, run.rows, int(observed(rej_obs).get("n") or 0),
                          written, "SUCCESS")


def load_deliveries(warehouse: Warehouse, folder: str, audit: AuditLog | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Load every delivered file below ``folder`` (see ``sources.deliveries``), oldest first.

    Each file goes through its feed's load; a later line of a file stands for the later
    row. The feeds of one day load side by side, as each has its own tables, and the next
    day follows when all are in. If one fails, the run stops there with its error.
    Returns one row per file: ``delivered_on, feed, rows_accepted, rows_rejected`` and
    ``table_rows``, the size of its table after the load.
    """
    audit = audit or AuditLog(warehouse)

    def load(delivery: tuple) -> tuple:
        day, spec, path = delivery
        ordered = replace(spec, order_by="line_no") if spec.key else spec
        r = load_feed(warehouse, read_delivery(warehouse.spark, path), ordered, audit, run_id, delivered_on=day)
        return day, spec.feed, r.rows_accepted, r.rows_rejected, r.rows_written

    report = []
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        for _, files in groupby(delivered_files(warehouse.spark, folder), key=lambda f: f[0]):
            report += pool.map(load, files)
    return warehouse.spark.createDataFrame(
        report, "delivered_on date, feed string, rows_accepted bigint, rows_rejected bigint, table_rows bigint")


def load_all(warehouse: Warehouse, source_dir: str, specs=FEEDS,
             audit: AuditLog | None = None, run_id: str | None = None) -> list[LoadResult]:
    """Load the feeds in their fixed order, stopping at the first failure.

    Earlier writes stay; the failed load is reported with status FAILED and
    later loads do not start.
    """
    spark = warehouse.spark
    audit = audit or AuditLog(warehouse)
    results = []
    for seq, spec in enumerate(specs, start=1):
        try:
            raw = read_source(spark, source_dir, spec.feed)
            results.append(load_feed(warehouse, raw, spec, audit, run_id, seq))
        except Exception as exc:
            results.append(LoadResult(seq, spec.label, 0, 0, 0, "FAILED", str(exc)[:255]))
            break
    return results


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.seq, r.feed, r.rows_accepted, r.rows_rejected, r.rows_written, r.status)
         for r in results],
        "seq int, feed string, rows_accepted bigint, rows_rejected bigint, "
        "rows_written bigint, status string")

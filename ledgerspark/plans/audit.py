"""Audit trail of every job: append-only events folded into run status rows.

Each job run gets a ``run_id`` and appends a ``STARTED`` event, then one
``SUCCESS`` (with the rows it wrote) or ``FAILED`` (with the error, cut to
255 characters) event. Events are only ever appended, and a failure to write
an event is reported as a warning: logging never fails the job it audits.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import AUDIT_EVENT, LOAD_LOG
from .warehouse import Warehouse

ERROR_LIMIT = 255


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunHandle:
    """What a running job reports back: the rows it wrote."""

    def __init__(self, run_id: str, process_name: str):
        self.run_id = run_id
        self.process_name = process_name
        self.rows = 0


class AuditLog:
    """Append-only job events kept in the warehouse table ``etl_logs``."""

    table = "etl_logs"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def record(self, run_id: str, process_name: str, status: str, rows: int = 0,
               error: str | None = None) -> None:
        event = (run_id, process_name, status, _now(), int(rows),
                 None if error is None else error[:ERROR_LIMIT])
        try:
            self.warehouse.append_rows(self.table, [event], AUDIT_EVENT)
        except Exception as exc:  # logging must never fail the job
            warnings.warn(f"audit event for {process_name} not written: {exc}")

    @contextlib.contextmanager
    def audited(self, process_name: str, run_id: str | None = None):
        """Run a block as one audited job; the block sets ``handle.rows``.

        A raised error is logged as ``FAILED`` and propagates.
        """
        handle = RunHandle(run_id or uuid.uuid4().hex, process_name)
        self.record(handle.run_id, process_name, "STARTED")
        try:
            yield handle
        except BaseException as exc:
            self.record(handle.run_id, process_name, "FAILED", 0, f"{type(exc).__name__}: {exc}")
            raise
        self.record(handle.run_id, process_name, "SUCCESS", handle.rows)

    def events(self) -> DataFrame:
        return self.warehouse.read_rows(self.table, AUDIT_EVENT)


def run_status(events: DataFrame) -> DataFrame:
    """One row per run: start, end, final status, rows and error.

    The end is the run's SUCCESS or FAILED event (the last one, should there
    be several); a run with only a STARTED event shows status STARTED.
    """
    is_end = F.col("status").isin("SUCCESS", "FAILED")
    return (events.groupBy("run_id").agg(
        F.first("process_name", ignorenulls=True).alias("process_name"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_time"))).alias("start_time"),
        F.max_by(F.when(is_end, F.struct("event_time", "status", "rows_processed",
                                         "error_message")),
                 F.when(is_end, F.col("event_time"))).alias("_end"))
        .select("run_id", "process_name", "start_time",
                F.col("_end.event_time").alias("end_time"),
                F.coalesce(F.col("_end.status"), F.lit("STARTED")).alias("status"),
                F.coalesce(F.col("_end.rows_processed"), F.lit(0).cast("long"))
                .alias("rows_processed"),
                F.col("_end.error_message").alias("error_message")))


class LoadLog:
    """Append-only ``load_log``: one row per mart refresh."""

    table = "load_log"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def record(self, table_name: str, rows: int) -> None:
        try:
            self.warehouse.append_rows(self.table, [(table_name, _now(), int(rows))], LOAD_LOG)
        except Exception as exc:  # logging must never fail the refresh
            warnings.warn(f"load_log row for {table_name} not written: {exc}")

    def rows(self) -> DataFrame:
        return self.warehouse.read_rows(self.table, LOAD_LOG)


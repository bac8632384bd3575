"""Where the warehouse keeps its tables, and the ways it writes them.

Two kinds of table live under one root folder (normally below the cluster's
shared ``spark.checkpoint.dir``):

* **Snapshot tables** (feeds, the loan-holiday mart, report copies). Every
  write lands in a fresh, never-modified data folder; it becomes the live
  content only when a one-row pointer naming it is committed to the table's
  ``_log``. Readers always follow the newest committed pointer, so they see
  the old content or the new one, never a mix, and a failed or unchecked
  write leaves the live table untouched. A pointer is one small file, written
  aside and then renamed to a name that must be free: it is never seen half
  written, and two writers cannot commit the same version. This is how full
  reloads, upserts, appends and publish-after-check swaps stay atomic on plain
  Parquet.
* **Period tables** (the daily marts and the monthly report), partitioned by
  the month of a date column (or by the day, for very large marts). A
  recompute of some days rewrites exactly the partitions holding them with
  Spark's dynamic partition overwrite, keeping their other days; a partition
  left empty is overwritten with an empty one, so stale rows never survive.
  A monthly table that is given spans of equal days keeps them as one row each;
  readers get the days. A daily table that is given equal rows as one row with
  their number keeps it so; readers get all of them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..functions.dates import as_date
from ..operators.copies import COPIES, repeated
from ..session import (commit_new_file, folder_names, path_exists, shared_dir,
                       write_new_file)


# Partition column of period tables: the first day of the month (or the day).
PERIOD = "period_start"
# In period tables that keep spans: the last day of a row. Without it, a row is one day.
UNTIL = "_until"
# Marks the folder of such a table.
SPANS = "_spans"
# Marks the folder of a daily table that keeps equal rows as one.
COUNTED = "_counted"
# Folder name of the monthly parts of an upserted table.
PART = "part"


class KeyViolation(ValueError):
    """A write would store a key twice."""


class CheckFailed(RuntimeError):
    """A candidate table failed the check that guards its publication."""


def observed(obs: Observation) -> dict:
    """Metrics of an observation; empty when the optimizer removed the observed
    plan (an input known to be empty is folded away before it runs)."""
    try:
        return dict(obs.get)
    except Exception:  # no metrics row: the observed input was empty
        return {}


def _stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Tables under one root folder. See the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "month"):
        if grain not in ("month", "day"):
            raise ValueError(f"period grain must be month or day, not {grain}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain
        # newest pointer per table, as this writer last read or committed it
        self._pointers: dict[str, dict] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, name: str, grain: str = "month") -> "Warehouse":
        """A fresh warehouse for one run, below the shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark)}/ledgerspark/{name}-{_stamp()}", grain)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # snapshot tables ---------------------------------------------------------

    def _log(self, table: str) -> str:
        return f"{self.path(table)}/_log"

    def _pointer(self, table: str) -> dict | None:
        # Another writer may have committed since: the log's folder names tell.
        committed = [f for f in folder_names(self.spark, self._log(table)) if f.startswith("n=")]
        if not committed:
            return None
        newest = max(committed)
        n = int(newest.removeprefix("n=").removesuffix(".json"))
        if self._pointers.get(table, {}).get("n") != n:
            row = self.spark.read.json(f"{self._log(table)}/{newest}").first()
            self._pointers[table] = {**json.loads(row["pointer"]), "n": n}
        return self._pointers[table]

    def exists(self, table: str) -> bool:
        return self._pointer(table) is not None

    def stage(self, table: str, df: DataFrame, sort_by: str | None = None) -> dict:
        """Write ``df`` to a new data folder without making it live.

        ``sort_by`` sorts rows within each file, so Parquet row-group
        statistics let readers skip by that column.
        """
        folder = f"{self.path(table)}/data/{_stamp()}"
        out = df.sortWithinPartitions(sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(folder)
        return {"folders": [folder], "schema": df.schema.json(), "sort_by": sort_by,
                "columns": df.columns}

    def publish(self, table: str, version: dict) -> None:
        """Make a staged version live by committing the next pointer."""
        current = self._pointer(table)
        n = 1 if current is None else current["n"] + 1
        pointer = json.dumps({k: v for k, v in version.items() if k != "n"})
        commit_new_file(self.spark, f"{self._log(table)}/n={n:010d}.json",
                        (json.dumps({"pointer": pointer}) + "\n").encode("utf-8"))
        self._pointers[table] = {**json.loads(pointer), "n": n}

    def read_version(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(json.loads(version["schema"]))
        return self.spark.read.schema(schema).parquet(*version["folders"]).select(*version["columns"])

    def read(self, table: str) -> DataFrame:
        version = self._pointer(table)
        if version is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self.read_version(version)

    def overwrite(self, table: str, df: DataFrame, sort_by: str | None = None) -> dict:
        """Full reload: the new content replaces the old one atomically."""
        version = self.stage(table, df, sort_by)
        self.publish(table, version)
        return version

    def revision(self, table: str) -> int:
        """How many versions of the table were committed."""
        return (self._pointer(table) or {"n": 0})["n"]

    def keep(self, table: str, name: str) -> None:
        """Keep what ``table`` holds now as table ``name``, without copying data."""
        self.publish(name, self._pointer(table))

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> dict:
        """Add rows without touching existing ones; the pointer lists both folders.

        ``batch`` names the rows: the commit that adds them records it, and
        appending the same batch again changes nothing.
        """
        current = self._pointer(table)
        batches = (current or {}).get("batches", [])
        if batch is not None and batch in batches:
            return current
        staged = self.stage(table, df, current.get("sort_by") if current else None)
        if current is not None:
            staged["folders"] = current["folders"] + staged["folders"]
            staged["schema"], staged["columns"] = current["schema"], current["columns"]
        staged["batches"] = batches + [batch] * (batch is not None)
        self.publish(table, staged)
        return staged

    def create_tables(self) -> list[str]:
        """Create every snapshot table of the warehouse that does not exist yet,
        empty and typed; period tables come into being with their first period."""
        from ..schemas import snapshot_tables
        made = []
        for name, schema in snapshot_tables().items():
            if not self.exists(name):
                self.create_like(name, schema)
                made.append(name)
        return made

    def create_like(self, table: str, like: StructType) -> None:
        """Create an empty table of the given shape if it does not exist."""
        if not self.exists(table):
            self.overwrite(table, self.spark.createDataFrame([], like))

    def upsert(self, table: str, updates: DataFrame, keys: list[str],
               order_by: str | None = None, part_by: str | None = None) -> dict:
        """Insert new keys and replace every non-key column of existing ones.

        Within the batch the row with the largest ``order_by`` wins per key
        (any row when ``order_by`` is None). The merged content is written as
        a new version, so the table being read is never overwritten.

        ``part_by`` names a date column of the key. The table is then kept in parts by
        month, and only the months that the batch has rows for are written anew.
        """
        from ..operators.feeds import latest_per_key
        cols = [c for c in updates.columns if c != order_by]
        batch = latest_per_key(updates, tuple(keys), order_by, cols)
        if part_by:
            return self._upsert_parts(table, batch, keys, part_by)
        if not self.exists(table):
            return self.overwrite(table, batch)
        old = self.read(table)
        kept = old.join(batch.select(*keys), keys, "left_anti")
        return self.overwrite(table, kept.unionByName(batch.select(*old.columns)))

    def _stage_parts(self, table: str, df: DataFrame, by: str) -> dict[str, str]:
        """Write ``df`` in parts by month of ``by``; the folder of each part that has rows."""
        folder = f"{self.path(table)}/data/{_stamp()}"
        months = df.withColumn(PART, F.date_format(by, "yyyy-MM")).hint("rebalance", PART)
        months.write.mode("errorifexists").partitionBy(PART).parquet(folder)
        return {name: f"{folder}/{name}" for name in folder_names(self.spark, folder) if name.startswith(f"{PART}=")}

    def _upsert_parts(self, table: str, batch: DataFrame, keys: list[str], by: str) -> dict:
        current = self._pointer(table)
        sent = self._stage_parts(table, batch, by)
        if not sent:
            return current or self.overwrite(table, batch)
        version = {"schema": batch.schema.json(), "sort_by": None, "columns": batch.columns}
        if current:
            version |= {k: current[k] for k in version}
        parts = (current or {}).get("parts", {})
        # A table that is not in parts yet is divided now, whole.
        shared = sent.keys() & parts.keys() if parts or not current else sent.keys()
        stale = [parts[name] for name in shared] if parts or not current else current["folders"]
        if stale:
            new = self.read_version({**version, "folders": [sent[name] for name in sorted(shared)]})
            old = self.read_version({**version, "folders": sorted(stale)})
            merged = old.join(new.select(*keys), keys, "left_anti").unionByName(new)
            sent |= self._stage_parts(table, merged, by)
        version["parts"] = parts | sent
        version["folders"] = sorted(version["parts"].values())
        self.publish(table, version)
        return version

    def publish_checked(self, table: str, candidate: DataFrame, check) -> dict:
        """Stage ``candidate``, run ``check`` on the staged copy, then publish.

        ``check(staged, live)`` gets the staged rows and the live table (or
        None) and returns True to publish. On False or an error the live
        table is left exactly as it was.
        """
        version = self.stage(table, candidate)
        staged = self.read_version(version)
        live = self.read(table) if self.exists(table) else None
        if not check(staged, live):
            raise CheckFailed(f"candidate for {table} failed its check; live table kept")
        self.publish(table, version)
        return version

    def insert_unique(self, table: str, rows: DataFrame, key: list[str]) -> dict:
        """All-or-nothing insert into a keyed table: refused if any key repeats,
        within the rows or against the table, and then nothing is written."""
        live = self.read(table)
        repeated = rows.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        clash = rows.select(*key).join(live.select(*key), key, "left_semi").limit(1).count()
        if repeated or clash:
            raise KeyViolation(f"insert into {table} repeats a key {key}; nothing written")
        return self.append(table, rows.select(*live.columns))

    # period tables -------------------------------------------------------------

    def _partition_values(self, path: str) -> set[dt.date]:
        """Values of the period partitions present (a folder listing, no scan)."""
        return {dt.date.fromisoformat(name.removeprefix(f"{PERIOD}="))
                for name in folder_names(self.spark, path) if name.startswith(f"{PERIOD}=")}

    def _files(self, path: str, part: dt.date) -> set[str]:
        return folder_names(self.spark, f"{path}/{PERIOD}={part.isoformat()}")

    def _period(self, col):
        c = F.col(col) if isinstance(col, str) else col
        return F.trunc(c, "MM") if self.grain == "month" else c

    def replace_period(self, table: str, df: DataFrame, column: str, start, end,
                       days: set | None = None, spans: tuple[str, str] | None = None) -> int:
        """Replace every day of ``start..end`` (or just ``days``) of a period table.

        The table is partitioned by the month (or, with ``grain="day"``, the
        day) of ``column``. Each affected partition is rewritten by dynamic
        partition overwrite with its rows outside the replaced days plus the
        new rows; Spark stages the files and swaps the partitions at commit,
        so reading the old partition while writing it is safe. A partition
        left with no rows is overwritten with an empty one, so stale rows
        never survive. The row count is observed during the same write. Returns the new rows written.

        ``spans`` names two date columns that ``df`` has in place of ``column``:
        each of its rows then holds for every day from the first to the second.
        Spans are cut where a partition ends. A monthly table stores them as they are.

        A column ``copies`` says how often each row of ``df`` stands. A daily table stores it.
        """
        if COPIES in df.columns and self.grain == "month":
            df = repeated(df)
        lo, hi = as_date(start), as_date(end)
        path = self.path(table)
        chosen = {as_date(d) for d in days} if days is not None else None
        if spans and chosen is not None:
            raise ValueError("spans replace whole periods, not chosen days")
        first, last = spans or (column, column)
        values = [c for c in df.columns if c not in (first, last)]

        def within(a: str, b: str):
            inside = (F.col(a) >= F.lit(lo)) & (F.col(b) <= F.lit(hi))
            return inside if chosen is None else inside & F.col(a).isin(sorted(chosen))

        touched_days = chosen if chosen is not None else None
        existing = self._partition_values(path)
        if touched_days is not None:
            touched = {self._period_value(d) for d in touched_days}
        else:
            touched = {p for p in existing if self._period_overlaps(p, lo, hi)}
        affected = existing & touched
        before = {part: self._files(path, part) for part in affected}
        new_obs = Observation(f"new_{_stamp()}")
        # a row outside the replaced days fails the job before anything commits
        guarded = F.when(within(first, last), F.col(first)).otherwise(
            F.raise_error(F.concat(F.lit(f"row outside {lo}..{hi} offered for {table}: "),
                                   F.col(first).cast("string"))).cast("date"))
        copies = F.col(COPIES) if COPIES in df.columns else F.lit(1)
        out = df.withColumn(first, guarded).observe(
            new_obs, F.sum((F.datediff(last, first) + 1) * copies).alias("rows"))
        if COPIES in df.columns and not self._keeps_copies(path):
            write_new_file(self.spark, f"{path}/{COUNTED}", b"")
        schema = StructType([StructField(column, DateType()), *[df.schema[c] for c in values]]) \
            if spans else df.schema
        if spans:
            out = self._cut(out, first, last)
            if self.grain == "month" and not self._keeps_spans(path):
                write_new_file(self.spark, f"{path}/{SPANS}", b"")
        keeps_spans = self._keeps_spans(path)
        out = out.select(F.col(first).alias(column), *values, *[F.col(last).alias(UNTIL)] * keeps_spans)
        if affected and self.grain == "month":
            if keeps_spans:
                old = self._stored_spans(path, schema, column).where(F.col(PERIOD).isin(sorted(affected)))
                kept = self._outside(old, column, lo, hi, chosen)
            else:
                old = self.read_period(table, schema, column)
                kept = old.where(self._period(column).isin(sorted(affected)) & ~within(column, column))
            out = out.unionByName(kept.select(*out.columns))
        out = out.withColumn(PERIOD, self._period(column))
        # Written from where the rows are: every task adds a file to each partition it has rows for.
        (out.sortWithinPartitions(PERIOD, column).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(path))
        stats = observed(new_obs)
        # a partition whose files are still the old ones has no rows any more
        empty = self.spark.createDataFrame([], schema)
        for part in sorted(p for p in affected if self._files(path, p) == before[p]):
            empty.write.mode("overwrite").parquet(f"{path}/{PERIOD}={part.isoformat()}")
        return int(stats.get("rows") or 0)

    def _cut(self, spans: DataFrame, first: str, last: str) -> DataFrame:
        """``spans`` cut where a partition ends."""
        step = F.expr(f"interval 1 {self.grain}")
        part = F.explode(F.sequence(self._period(first), self._period(last), step))
        ends = F.last_day("_part") if self.grain == "month" else F.col("_part")
        return (spans.withColumn("_part", part)
                .withColumns({first: F.greatest(first, "_part"), last: F.least(last, ends)})
                .drop("_part"))

    def _keeps_spans(self, path: str) -> bool:
        return SPANS in folder_names(self.spark, path)

    def _keeps_copies(self, path: str) -> bool:
        return COUNTED in folder_names(self.spark, path)

    def _stored_spans(self, path: str, schema: StructType, column: str) -> DataFrame:
        """The rows as stored, ``column`` being the first day and ``UNTIL`` the last."""
        full = StructType([*schema.fields, StructField(UNTIL, DateType()), StructField(PERIOD, DateType())])
        rows = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return rows.withColumn(UNTIL, F.coalesce(UNTIL, column))

    @staticmethod
    def _outside(spans: DataFrame, column: str, lo: dt.date, hi: dt.date, chosen: set | None) -> DataFrame:
        """What is left of ``spans`` without the days ``lo..hi`` (or those of them that are ``chosen``)."""
        values = [c for c in spans.columns if c not in (column, UNTIL, PERIOD)]
        if chosen is not None:
            days = F.filter(F.sequence(column, UNTIL), lambda d: ~(d.between(lo, hi) & d.isin(sorted(chosen))))
            return spans.select(F.explode(days).alias(column), *values).withColumn(UNTIL, F.col(column))
        before = F.struct(F.col(column), F.least(UNTIL, F.date_sub(F.lit(lo), 1)).alias(UNTIL))
        after = F.struct(F.greatest(column, F.date_add(F.lit(hi), 1)).alias(column), F.col(UNTIL))
        return spans.select(*values, F.inline(F.array(before, after))).where(F.col(column) <= F.col(UNTIL))

    def _period_value(self, d: dt.date) -> dt.date:
        return d.replace(day=1) if self.grain == "month" else d

    def _period_overlaps(self, part: dt.date, lo: dt.date, hi: dt.date) -> bool:
        if self.grain != "month":
            return lo <= part <= hi
        nxt = (part.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return part <= hi and nxt > lo

    def read_period(self, table: str, schema: StructType, column: str,
                    start=None, end=None, days=None) -> DataFrame:
        """Read a period table with its declared schema (empty when absent).

        ``start``/``end`` or a few ``days`` restrict the rows and prune the
        partitions outside them.
        """
        path = self.path(table)
        if self._keeps_copies(path):
            return repeated(self.read_counted(table, schema, column, start, end, days))
        return self._read_period(table, schema, column, start, end, days)

    def read_counted(self, table: str, schema: StructType, column: str,
                     start=None, end=None, days=None) -> DataFrame:
        """Like :meth:`read_period`, with the number of equal rows in column ``copies``
        where the table keeps them as one."""
        if not self._keeps_copies(self.path(table)):
            return self._read_period(table, schema, column, start, end, days).withColumn(COPIES, F.lit(1).cast("long"))
        counted = StructType([*schema.fields, StructField(COPIES, LongType())])
        return self._read_period(table, counted, column, start, end, days).fillna(1, COPIES)

    def _read_period(self, table: str, schema: StructType, column: str,
                     start=None, end=None, days=None) -> DataFrame:
        path = self.path(table)
        full = StructType(schema.fields + [StructField(PERIOD, DateType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        if self._keeps_spans(path):
            rows = self.read_spans(table, schema, column, start, end, days)
            within = F.sequence("span_lo", "span_hi")
            if days is not None:
                wanted = F.array(*[F.lit(d) for d in sorted({as_date(d) for d in days})]).cast("array<date>")
                within = F.filter(wanted, lambda d: d.between(F.col("span_lo"), F.col("span_hi")))
            return rows.withColumn(column, F.explode(within)).select(*schema.names)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        if start is not None:
            lo = as_date(start)
            df = df.where((F.col(PERIOD) >= F.lit(self._period_value(lo)))
                          & (F.col(column) >= F.lit(lo)))
        if end is not None:
            hi = as_date(end)
            df = df.where((F.col(PERIOD) <= F.lit(hi)) & (F.col(column) <= F.lit(hi)))
        if days is not None:
            wanted = sorted({as_date(d) for d in days})
            df = df.where(F.col(PERIOD).isin(sorted({self._period_value(d) for d in wanted}))
                          & F.col(column).isin(wanted))
        return df.select(*schema.names)

    def read_spans(self, table: str, schema: StructType, column: str,
                   start=None, end=None, days=None) -> DataFrame:
        """Rows of a monthly table as spans of equal days, ``span_lo`` to ``span_hi``, in place of ``column``.

        Spans are cut at ``start`` and ``end``; with ``days``, only those holding one of them are read.
        """
        path = self.path(table)
        values = [c for c in schema.names if c != column]
        if not self._keeps_spans(path):
            rows = self.read_period(table, schema, column, start, end, days)
            return rows.select(F.col(column).alias("span_lo"), F.col(column).alias("span_hi"), *values)
        rows = self._stored_spans(path, schema, column)
        first, last = F.col(column), F.col(UNTIL)
        if start is not None:
            lo = as_date(start)
            rows = rows.where((F.col(PERIOD) >= F.lit(self._period_value(lo))) & (last >= F.lit(lo)))
            first = F.greatest(first, F.lit(lo))
        if end is not None:
            hi = as_date(end)
            rows = rows.where((F.col(PERIOD) <= F.lit(hi)) & (F.col(column) <= F.lit(hi)))
            last = F.least(last, F.lit(hi))
        if days is not None:
            wanted = sorted({as_date(d) for d in days})
            holds = [F.lit(d).between(F.col(column), F.col(UNTIL)) for d in wanted]
            rows = rows.where(F.col(PERIOD).isin(sorted({self._period_value(d) for d in wanted}))
                              & reduce(Column.__or__, holds, F.lit(False)))
        return rows.select(first.alias("span_lo"), last.alias("span_hi"), *values)

    # small append-only logs ------------------------------------------------------

    def append_rows(self, table: str, rows: list[tuple], schema: StructType) -> None:
        """Append a few driver-side rows (audit events, progress marks) to a log.

        Each call creates one new JSON-lines file through the table path's
        file system, never touching earlier files; no Spark job is needed for
        a handful of rows.
        """
        lines = []
        for row in rows:
            rec = {}
            for field, value in zip(schema.names, row):
                rec[field] = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else value
            lines.append(json.dumps(rec, ensure_ascii=False))
        write_new_file(self.spark, f"{self.path(table)}/{_stamp()}.json",
                       ("\n".join(lines) + "\n").encode("utf-8"))

    def read_rows(self, table: str, schema: StructType) -> DataFrame:
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self.path(table))

"""Which version of a record is in force, where versions overlap.

Of all versions valid on a day, the one that started last is in force. When it ends
inside an older one, the older one resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "data_actual_date", "data_actual_end_date"


def in_force(versions: DataFrame, key: str, values: list[str], start: str = START,
             end: str = END) -> DataFrame:
    """Spans of days without overlaps, each with the ``values`` of the version in force.

    Output: key, span_lo, span_hi, values. A NULL end is valid on no day, nor is a
    version that ends before it starts. Versions are compared only within a chain of
    overlapping ones. A key has at most one version per start, so a chain holds at
    most as many versions as it has days; a long history without overlaps is split
    into chains of one.
    """
    v = versions.where(F.col(start) <= F.col(end)).select(
        key, F.col(start).alias("lo"), F.col(end).alias("hi"), F.struct(*values).alias("version"))
    w = Window.partitionBy(key).orderBy("lo", "hi")
    covered = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(covered < F.col("lo"), F.lit(True)).cast("int")
    chains = (v.withColumn("_opens", opens)
              .withColumn("_chain", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(key, "_chain").agg(F.collect_list(F.struct("lo", "hi", "version")).alias("v")))
    # The version in force changes only where one starts or the day after one ends.
    edges = F.array_sort(F.array_distinct(F.concat(
        F.transform("v", lambda x: x["lo"]), F.transform("v", lambda x: F.date_add(x["hi"], 1)))))
    spans = F.transform(
        F.arrays_zip(F.slice("edges", 1, F.size("edges") - 1).alias("lo"),
                     F.slice("edges", 2, F.size("edges") - 1).alias("next")),
        lambda e: F.struct(e["lo"].alias("span_lo"), F.date_sub(e["next"], 1).alias("span_hi"),
                           F.array_max(F.filter("v", lambda x: (x["lo"] <= e["lo"]) & (x["hi"] >= e["lo"])))
                           ["version"].alias("version")))
    return (chains.withColumn("edges", edges).select(key, F.inline(spans))
            .select(key, "span_lo", "span_hi", "version.*"))


def joined_runs(spans: DataFrame, key: str, same: list[str], aggregates=(), start: str = "span_lo",
                end: str = "span_hi") -> DataFrame:
    """Join each key's spans that follow each other day on day with equal ``same`` columns.

    Spans must not overlap. Output: key, start and end of each run, the ``same``
    columns, then ``aggregates`` over the run's spans.
    """
    w = Window.partitionBy(key).orderBy(start)
    follows = F.lag(end).over(w) == F.date_sub(start, 1)
    for c in same:
        follows = follows & F.lag(c).over(w).eqNullSafe(F.col(c))
    marked = spans.withColumn("_new", (~F.coalesce(follows, F.lit(False))).cast("int"))
    return (marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_run").agg(F.min(start).alias(start), F.max(end).alias(end),
                                      *[F.first(c).alias(c) for c in same], *aggregates).drop("_run"))


def repaired(versions: DataFrame, key: str, values: list[str], start: str = START,
             end: str = END) -> DataFrame:
    """``versions`` rebuilt so that a key has one version a day, in the same columns.

    The same days stay covered. Adjoining spans with equal values become one version,
    and repairing the result again changes nothing.
    """
    runs = joined_runs(in_force(versions, key, values, start, end), key, values)
    return (runs.withColumnsRenamed({"span_lo": start, "span_hi": end})
            .select(*[c for c in versions.columns if c in (key, start, end, *values)]))

"""Put every document together with the next one, in ascending order of ``doc_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Documents that one range of ids holds, and the most ranges there are.
RANGE, MOST_RANGES, CUTS = 2000, 100_000, 256


def _range_number(place: Column, cuts: list[int], steps: int) -> Column:
    """A number that never falls as ``place`` rises: even steps between the quantiles."""
    def between(lo: int, hi: int) -> Column:
        if hi - lo == 1:
            low, high = float(cuts[lo]), float(cuts[hi])
            part = F.floor((place.cast("double") - low) / max(high - low, 1.0) * steps)
            return F.greatest(F.lit(0), F.least(F.lit(steps - 1), part)) + lo * steps
        mid = (lo + hi) // 2
        return F.when(place < cuts[mid], between(lo, mid)).otherwise(between(mid, hi))
    return between(0, len(cuts) - 1)


def ranged(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of all rows, in ``range`` numbers that follow the ids.

    The first document of each range also stands, as a ``guest``, at the end of the
    range before it (that of the first range in the last one), so that within every
    range each document has its successor. Rows without an id come first.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    docs = docs.select("doc_id", "text", place.alias("place"))
    total = docs.count()
    parts = max(1, min(CUTS, total // RANGE))
    cuts = docs.agg(F.percentile_approx("place", [i / parts for i in range(parts + 1)], 10_000)).first()[0]
    cuts = sorted(set(cuts or [0]))
    cuts = [*cuts, cuts[-1] + 1] if len(cuts) == 1 else cuts
    steps = max(1, min(total // RANGE, MOST_RANGES) // (len(cuts) - 1))
    docs = docs.withColumn("range", _range_number(F.col("place"), cuts, steps))
    # At most MOST_RANGES rows of two numbers.
    firsts = docs.groupBy("range").agg(F.min("place").alias("place"))
    before = F.lag("range").over(W.orderBy("range"))
    last = F.max("range").over(W.partitionBy())
    guests = F.broadcast(firsts.select("place", F.coalesce(before, last).alias("guest_of")))
    at = F.filter(F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                          F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))),
                  lambda x: x["range"].isNotNull())
    return docs.join(guests, "place", "left").select("doc_id", "text", "place", F.explode(at).alias("at")).select(
        "doc_id", "text", "place", "at.range", "at.guest")


def in_order() -> W:
    """The order of documents within their range."""
    return W.partitionBy("range").orderBy("guest", "place", F.md5(F.coalesce("text", F.lit(""))))

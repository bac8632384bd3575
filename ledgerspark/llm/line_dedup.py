"""Drop lines that many documents share, or all but the first place of each.

Lines are compared by key: stripped of white space at both ends, A to Z in lower case.
Only digests of keys are ever shuffled, sorted by key, document and position, so that
one pass over a partition meets each document's first place of a key. What comes back
for a document is not its text but a bitmap of the lines to keep, run by run.

A key that a large share of all documents holds would fill one partition. Every key is
therefore counted in parts of its documents first, and the parts are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerspark.llm.tables import whole_text, written

WHITE = " \t\n\x0b\x0c\r"
PARTS = 1024  # parts of the documents in which a key is counted

# What tells a document apart: its id, and its text should ids repeat or be missing.
DOCUMENT = ["doc_id", "version"]
KEY = ["key", "check"]  # two independent digests, as one may collide in a large corpus


def lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _version() -> Column:
    return F.xxhash64(whole_text()).alias("version")


def _places(docs: DataFrame) -> DataFrame:
    """Every line with a key that is not empty: its document, position and digests."""
    lowered = F.translate(whole_text(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = F.transform(lines(lowered), lambda line: F.btrim(line, F.lit(WHITE)))
    digests = F.transform(keys, lambda key: F.when(key != "", F.struct(
        F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("check"))))
    each = docs.select("doc_id", _version(), F.posexplode(digests).alias("line", "digest"))
    return each.where("digest is not null").select(
        *DOCUMENT, "line", "digest.*", F.pmod(F.xxhash64(*DOCUMENT), F.lit(PARTS)).cast("int").alias("part"))


def keep_bitmaps(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines of each document stay, when keys found in ``least`` documents go.

    With ``keep_first`` the first place of such a key, by document and position, stays.
    Returns ``doc_id, version, dropped, keep`` for the documents that lose lines:
    ``dropped`` counts them, ``keep`` lists the runs of lines between them as
    ``start, length``, the last run open-ended. Missing and empty texts have no keys.
    Rows equal in id and text count as one document.
    """
    places = written(_places(docs), "lines")
    sort = [*KEY, "part", *DOCUMENT, "line"]
    ordered = places.repartitionByRange(*KEY, "part").sortWithinPartitions(*sort)
    in_part = W.partitionBy(*KEY, "part").orderBy(*DOCUMENT, "line")
    document = F.struct(*DOCUMENT)
    first = ~F.lag(document).over(in_part).eqNullSafe(document)
    counted = ordered.withColumn("first", first).where("first").groupBy(*KEY, "part").agg(
        F.count("*").alias("documents"), F.min(F.struct(*DOCUMENT, "line")).alias("place"))
    # At most PARTS rows of each key.
    whole = W.partitionBy(*KEY)
    shared = counted.select(*KEY, "part", F.sum("documents").over(whole).alias("documents"),
                            F.min("place").over(whole).alias("place")).where(F.col("documents") >= least)
    gone = places.join(shared.select(*KEY, "part", "place"), [*KEY, "part"])
    if keep_first:
        gone = gone.where(~F.struct(*DOCUMENT, "line").eqNullSafe(F.col("place")))
    cuts = gone.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("line")).alias("cuts"))
    edges = F.arrays_zip(F.concat(F.array(F.lit(-1)), "cuts").alias("before"),
                         F.concat("cuts", F.array(F.lit(2**31 - 1))).alias("after"))
    runs = F.transform(edges, lambda e: F.struct((e["before"] + 1).alias("start"),
                                                 (e["after"] - e["before"] - 1).alias("length")))
    return cuts.select(*DOCUMENT, F.size("cuts").cast("long").alias("dropped"),
                       F.filter(runs, lambda r: r["length"] > 0).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The text with only the lines that a bitmap keeps; the whole text without one."""
    runs = F.transform(keep, lambda r: F.slice(lines(text), r["start"] + 1, r["length"]))
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.flatten(runs), "\n"))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`keep_bitmaps` drops cut out of ``text``, and ``dropped`` beside it.

    All other columns stay, but for an older ``dropped``; texts without cuts are unchanged.
    """
    theirs = bitmaps.select(F.struct("doc_id", "version").alias("_of"), F.struct("dropped", "keep").alias("_map"))
    rows = docs.select(F.struct("*").alias("_doc"), F.struct("doc_id", _version()).alias("_of"))
    joined = rows.join(theirs, rows["_of"].eqNullSafe(theirs["_of"]), "left")
    text = kept_lines(F.coalesce("_doc.text", F.lit("")), F.col("_map.keep"))
    kept = F.when(F.col("_map").isNull(), F.col("_doc.text")).otherwise(text)
    return joined.select(*[(kept if c == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns if c != "dropped"],
                         F.coalesce("_map.dropped", F.lit(0)).cast("long").alias("dropped"))

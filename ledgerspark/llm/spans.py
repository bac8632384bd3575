"""Find pattern matches with their character positions, using SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerspark.llm.tables import whole_text, written

# Characters kept from the text before a match, for rules that read its context.
CONTEXT = 32


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Matches of one pattern, each with the length and the end of the gap before it."""
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.when(F.size(parts) > 0, F.slice(F.split(text, pattern, -1), 1, F.size(parts)))
    return F.struct(F.lit(kind).alias("kind"), F.transform(
        F.arrays_zip(parts.alias("part"), gaps.alias("gap")),
        lambda x: F.struct(x["part"].alias("part"), F.char_length(x["gap"]).alias("gap"),
                           F.right(x["gap"], F.lit(CONTEXT)).alias("before"))).alias("matches"))


def scan(docs: DataFrame, patterns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Match every pattern, leftmost and without overlaps, in every whole text.

    Returns two tables. The first has one row per row of ``docs``: ``doc_id`` and
    ``text_key``, a digest of the text. The second has one row per match and
    distinct text: ``text_key, kind, part, before, start, end`` in characters, end
    exclusive. Each text is read once; copies share their matches.
    """
    text = whole_text()
    rows = written(docs.select(
        "doc_id", F.md5(text).alias("text_key"),
        F.filter(F.array(*[_found(text, k, p) for k, p in patterns.items()]),
                 lambda x: F.size(x["matches"]) > 0).alias("found")), "matches")
    texts = (rows.where(F.size("found") > 0).groupBy("text_key")
             .agg(F.first("found").alias("found")))
    each = texts.select("text_key", F.explode("found").alias("f")).select(
        "text_key", "f.kind", F.posexplode("f.matches").alias("nr", "m"))
    so_far = W.partitionBy("text_key", "kind").orderBy("nr")
    end = F.sum(F.col("m.gap") + F.char_length("m.part")).over(so_far)
    matches = each.select("text_key", "kind", "m.part", "m.before", end.alias("end")).select(
        "text_key", "kind", "part", "before",
        (F.col("end") - F.char_length("part")).alias("start"), "end")
    return rows.select("doc_id", "text_key"), matches


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(docs: DataFrame, found: DataFrame, mask: str) -> DataFrame:
    """``docs`` with every span of ``found`` (``text_key, start, end``) replaced by ``mask``.

    Overlapping spans are replaced once. Columns and other texts stay as they are.
    """
    before = W.partitionBy("text_key").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    cuts = (found.withColumn("since", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("text_key").agg(
                F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("since"),
                                                   F.struct("start", "since")))).alias("cuts"),
                F.max("end").alias("last")))
    rows = docs.select(F.struct("*").alias("doc"), F.md5(whole_text()).alias("text_key"))
    text = F.col("doc.text")
    kept = F.concat(
        F.array_join(F.transform("cuts", lambda c: F.concat(
            F.substring(text, c["since"].cast("int") + 1, (c["start"] - c["since"]).cast("int")),
            F.lit(mask))), ""),
        F.substring(text, F.col("last").cast("int") + 1, F.lit(2**31 - 1)))
    out = rows.join(cuts, "text_key", "left").select(
        "doc", F.when(F.col("cuts").isNull(), text).otherwise(kept).alias("masked"))
    return out.select(*[F.col("masked").alias(c) if c == "text" else F.col("doc")[c].alias(c)
                        for c in docs.columns])

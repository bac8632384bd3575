"""SimHash fingerprints of texts, and all fingerprints within a few bits of each other.

Every pair of neighbouring words votes with its hash on the 64 bits of its text's
fingerprint, weighted by the first word's length, so similar texts agree on most
bits. SQL functions only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


def term_votes(text: Column) -> Column:
    """Neighbouring words of a text as an array to explode; the last word stands alone."""
    words = F.split(text, r"[\x20\t-\r]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))


def with_fingerprint(terms: DataFrame, keys: list[str]) -> DataFrame:
    """One ``fingerprint long`` for each ``keys``, from rows with a ``term`` each."""
    code = F.xxhash64("term.a", "term.b")
    weight = F.char_length("term.a").cast("long")
    # Each sum counts the votes for two bits, 32 places apart, in its two halves.
    lanes = F.lit(1 | 1 << 32)
    sums = terms.withColumn("code", code).withColumn("weight", weight).groupBy(*keys).agg(
        F.sum("weight").alias("total"),
        *[F.sum(F.shiftrightunsigned("code", i).bitwiseAND(lanes) * F.col("weight")).alias(f"v{i}")
          for i in range(32)])
    half = lambda i: F.shiftrightunsigned(f"v{i % 32}", 32) if i >= 32 else F.col(f"v{i}").bitwiseAND(F.lit(2**32 - 1))
    bit = lambda i: F.when(half(i) * 2 > F.col("total"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
    value = bit(0)
    for i in range(1, BITS):
        value = value.bitwiseOR(bit(i))
    return sums.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lpad(F.hex(fingerprint), 16, "0")


def near_counts(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """For every distinct ``fingerprint``, how many other rows lie within ``radius`` bits.

    Cut into twice ``radius`` blocks, two such fingerprints agree on at least
    ``radius`` whole blocks. One table for each choice of blocks therefore finds all
    of them by equality. A pair that meets in several tables counts in the first.
    """
    blocks = 2 * radius
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long")
    choices = list(combinations(range(blocks), radius))
    distinct = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    tables = distinct.select("fingerprint", "copies", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(signed(sum(masks[b] for b in c))) for c in choices])).alias("nr", "key"))
    other = tables.select("nr", "key", F.col("fingerprint").alias("other"), F.col("copies").alias("others"))
    differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
    equal = F.filter(F.array(*[F.when(differ.bitwiseAND(signed(m)) == 0, i) for i, m in enumerate(masks)]),
                     lambda x: x.isNotNull())
    first = F.array_position(F.array(*[F.array(*map(F.lit, c)) for c in choices]), F.slice(equal, 1, radius)) - 1
    pairs = (tables.join(other, ["nr", "key"]).where(F.col("fingerprint") != F.col("other"))
             .where(F.bit_count(differ) <= radius).where(F.col("nr") == first))
    return (pairs.select("fingerprint", "others")
            .unionByName(distinct.select("fingerprint", (F.col("copies") - 1).alias("others")))
            .groupBy("fingerprint").agg(F.sum("others").alias("near")))

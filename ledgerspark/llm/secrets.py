"""Find credentials in text by linking their parts.

A credential has up to three parts: an access identifier, a secret and an
endpoint. Well-formed secrets are reported wherever they stand. Weak candidates
(short secrets, bare keys, user names) are common in ordinary text, so they are
reported only when a complementary part stands within ``reach`` characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.spans import scan

_SECRET = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

PATTERNS = {
    # secrets that are reported on their own
    "assign": _SECRET,
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
    # parts that count only together with others
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "user": r"(?i:user(name)?|login|client_?id|account)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.@-]{3,}+",
    "endpoint": r"(?i:https?|jdbc:[a-z]+|s3|ftp|mongodb|redis)://[A-Za-z0-9._:@/-]++",
}
STRONG = ["assign", "access", "hex"]

# What each kind contributes to a credential.
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "short": "secret",
         "access": "identifier", "user": "identifier", "endpoint": "endpoint"}


def find_secrets(docs: DataFrame, reach: int = 200) -> tuple[DataFrame, DataFrame]:
    """Credentials in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns the rows (``doc_id, text_key``), one per row of ``docs``, and the spans
    of each distinct text (``text_key, kind, start, end, strong``). A missing text
    counts as empty. Repeated rows each get their row and share the text's spans.
    Other columns are ignored. ``reach`` is the scope: the largest distance, in
    characters, between the starts of two parts of one credential.
    """
    rows, found = scan(docs, PATTERNS)
    value = F.regexp_extract("part", _SECRET, 2)
    parts = found.withColumn("kind", F.when(
        (F.col("kind") == "assign") & (F.char_length(value) < 8), "short").otherwise(F.col("kind")))
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    parts = parts.select("text_key", "kind", "start", "end", role.alias("role"),
                         F.floor(F.col("start") / reach).alias("cell"),
                         F.col("kind").isin(STRONG).alias("strong"))

    # Interval join: parts within reach lie in the same or a neighbouring cell, and
    # of a neighbouring cell the part nearest to the border decides.
    near = parts.groupBy("text_key", "cell", F.col("role").alias("other")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(~F.col("strong") & (F.col("kind") != "endpoint")).withColumn(
        "cell", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
    linked = weak.join(near, ["text_key", "cell"]).where(
        (F.col("other") != F.col("role"))
        & (F.col("last") >= F.col("start") - reach) & (F.col("first") <= F.col("start") + reach))
    columns = ["text_key", "kind", "start", "end", "strong"]
    return rows, parts.where("strong").select(columns).unionByName(
        linked.select(columns).distinct())

"""Find personal data: wide-open proposals, judged by boosted trees.

Generators propose every span that could be personal data, overlaps included.
Well-formed addresses, cards and phone numbers are always kept. Gradient-boosted trees
judge the rest: addresses written out as "name (at) host (dot) org", phone numbers
without a country code and bank accounts. No such span comes with a label, so the trees
learn from other evidence: the well-formed spans rewritten in these ways, the checksum of
bank accounts and the words before a number. A span is kept above its kind's threshold,
which is calibrated on texts that the trees have not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerspark.llm.spans import scan
from ledgerspark.llm.tables import written

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # proposals that only the trees can accept
    "address": r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\]|@)\x20?[A-Za-z0-9-]++(?:\x20?(?:\(dot\)|\[dot\]|\.)\x20?[A-Za-z0-9-]++)*+",
    "number": r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
BASE = ["email", "ip", "card", "phone"]
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ["chars", "digits", "letters", "separators", "groups", "longest_group", "ats",
            "dots", "luhn", "iban", "word_before", "digit_before", "cue_before"]
# Words that announce a personal number.
CUE = r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|card|account|iban|ssn|contact)\b[^\n0-9]{0,12}$"
AT, DOT = r"@|\(at\)|\[at\]", r"\.|\(dot\)|\[dot\]"


def _luhn(digits: Column) -> Column:
    """Whether the digits' checksum, doubling every second one from the right, is 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _well_formed(digits: Column) -> Column:
    kind, n = F.col("kind"), F.char_length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.col("part").rlike(rf"^{_PART}(\.{_PART}){{3}}$"))
            .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).otherwise(False))


def _iban(part: Column) -> Column:
    """Whether a bank account's checksum, its country code and check digits last, is right."""
    plain = F.replace(part, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.left(plain, F.lit(4)))
    # A letter stands for two digits, A for 10.
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


def _features(spans: DataFrame) -> DataFrame:
    part, before, digits = F.col("part"), F.col("before"), F.regexp_replace("part", "[^0-9]", "")
    count = lambda pattern: F.regexp_count(part, F.lit(pattern))
    groups = F.transform(F.regexp_extract_all(part, F.lit("[0-9]+"), F.lit(0)), F.char_length)
    values = {
        "chars": F.char_length(part), "digits": F.char_length(digits), "letters": count("[A-Za-z]"),
        "separators": count("[^A-Za-z0-9]"), "groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(groups), F.lit(0)), "ats": count(AT), "dots": count(DOT),
        "luhn": F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        "iban": F.when(F.col("kind") == "account", _iban(part)).otherwise(False),
        "word_before": before.rlike(r"\p{L}[\x20]?$"), "digit_before": before.rlike(r"[0-9][^\p{L}]{0,2}$"),
        "cue_before": before.rlike(CUE)}
    return spans.withColumns({name: values[name].cast("double") for name in FEATURES})


def _rewritten(base: DataFrame) -> DataFrame:
    """Well-formed addresses and phone numbers as people write them to others, by turns."""
    part, turn = F.col("part"), F.pmod(F.xxhash64("part"), F.lit(3))
    host = F.substring_index(part, "@", -1)
    address = [F.concat(F.substring_index(part, "@", 1), F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
               for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."))]
    number = [F.regexp_replace(part, lead, "") for lead in (r"^\+", r"^\+[0-9][\x20-]*", r"^\+[0-9]{2}[\x20-]*")]
    by_turn = lambda c: F.when(turn == 0, c[0]).when(turn == 1, c[1]).otherwise(c[2])
    return base.where(F.col("kind").isin("email", "phone")).withColumns({
        "part": F.when(F.col("kind") == "email", by_turn(address)).otherwise(by_turn(number)),
        "kind": F.when(F.col("kind") == "email", "address").otherwise("number")})


def _label() -> Column:
    """1 or 0 where evidence decides whether a proposal is personal, else NULL."""
    return (F.when(F.col("kind") == "account", F.col("iban"))
            .when(F.col("kind") == "number", F.col("cue_before"))
            .when(F.col("dots") == 0, 0.0))


def _accepted(base: DataFrame, proposals: DataFrame, sample: int, precision: float) -> DataFrame:
    """The proposals that the trees accept; none if there is nothing to learn from."""
    fold = F.pmod(F.xxhash64("text_key"), F.lit(4))
    columns = ["text_key", "kind", "label", *FEATURES]
    labelled = written(proposals.withColumn("label", _label()).where("label is not null").select(columns).unionByName(
        _features(_rewritten(base)).withColumn("label", F.lit(1.0)).select(columns)), "labelled")
    seen = labelled.where(fold != 0)
    total = seen.groupBy("label").count().collect()
    if len(total) < 2:
        return proposals.withColumn("level", F.lit(0)).limit(0)
    rows = sum(r["count"] for r in total)
    if rows > sample:
        seen = seen.sample(sample / rows, seed=1)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(assemble.transform(seen))
    scored = lambda rows: model.transform(assemble.transform(rows)).withColumn(
        "level", F.floor(vector_to_array("probability")[1] * 100))
    # Each kind's lowest level from which on unseen proposals reach the wanted precision.
    above = W.partitionBy("kind").orderBy(F.desc("level"))
    cuts = (scored(labelled.where(fold == 0)).groupBy("kind", "level").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
            .select("kind", "level", (F.sum("good").over(above) / F.sum("n").over(above)).alias("precision"))
            .where(F.col("precision") >= precision).groupBy("kind").agg(F.min("level").alias("cut")))
    return scored(proposals).join(F.broadcast(cuts), "kind").where(F.col("level") >= F.col("cut"))


def _apart(base: DataFrame, others: DataFrame) -> DataFrame:
    """Those ``others`` that overlap no span of ``base``."""
    order = W.partitionBy("text_key").orderBy("start", "end")
    taken = lambda c: F.when(F.col("base"), F.col(c))
    before = F.max(taken("end")).over(order.rowsBetween(W.unboundedPreceding, -1))
    after = F.min(taken("start")).over(order.rowsBetween(1, W.unboundedFollowing))
    return (base.unionByName(others).withColumns({"before_end": before, "after_start": after}).where(
        ~F.col("base") & (F.coalesce("before_end", F.lit(0)) <= F.col("start"))
        & (F.coalesce("after_start", F.col("end")) >= F.col("end"))).drop("before_end", "after_start"))


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping spans as one, of the kind that the trees are surest of."""
    order = W.partitionBy("text_key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    return (spans.withColumn("opens", (F.coalesce(reached, F.lit(0)) <= F.col("start")).cast("int"))
            .withColumn("nr", F.sum("opens").over(order.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("text_key", "nr").agg(F.max_by("kind", F.struct("level", "kind")).alias("kind"),
                                           F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("base", F.lit(False)))


def find_personal_data(docs: DataFrame, sample: int = 200_000,
                       precision: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns the rows (``doc_id, text_key``), one per row of ``docs``, and the spans
    of each distinct text (``text_key, kind, start, end, base``); ``base`` marks the
    well-formed ones; the others overlap neither these nor each other. A missing text
    counts as empty; repeated rows share their text's spans; other columns are ignored.
    The trees are fitted on at most about ``sample`` examples; ``precision`` is what
    accepted proposals of a kind must reach on texts kept out of the fit. Without
    examples for and against only well-formed spans are returned.
    """
    rows, found = scan(docs, PATTERNS)
    digits = F.regexp_replace("part", "[^0-9]", "")
    spans = written(found.withColumn("base", _well_formed(digits)).where(
        F.col("base") | ~F.col("kind").isin(BASE)), "proposals")
    base = spans.where("base")
    proposals = written(_features(_apart(base, spans.where("not base"))), "doubtful")
    columns = ["text_key", "kind", "start", "end", "base"]
    return rows, base.select(columns).unionByName(
        _joined(_accepted(base, proposals, sample, precision)).select(columns))

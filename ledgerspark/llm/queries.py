"""Each text operator applied to its whole table, with digest columns for comparison.

Every function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerspark.llm import (byte_bpe, fill_in_middle, fingerprints, line_dedup, merkle, near_duplicates,
                             packing, personal_data, pseudo_likelihood, secrets, spans, succession, top_k, toxicity)
from ledgerspark.llm.tables import whole_text, written


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _span_report(rows: DataFrame, found: DataFrame, kinds: list[str], base: str,
                 kind_first: bool) -> DataFrame:
    """Counts and positions of the spans of each document."""
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")), F.lit(0))
    rank = F.when(rank == 0, len(kinds) + 1).otherwise(rank)
    order = [rank.alias("rank"), F.col("start")] if kind_first else [F.col("start"), rank.alias("rank")]
    span = F.struct(*order, "kind", "end")
    per_text = found.groupBy("text_key").agg(
        *[F.count(F.when(F.col(base) & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds],
        F.array_sort(F.collect_list(F.when(F.col(base), span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("all"))
    text = lambda name: F.coalesce(spans.joined(F.col(name)), F.lit(""))
    return rows.join(per_text, "text_key", "left").select(
        "doc_id", *[F.coalesce(F.col(f"n_{k}"), F.lit(0)).alias(f"n_{k}") for k in kinds],
        F.sha2(text("base"), 256).alias("base_sha256"), text("all").alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    rows, found = secrets.find_secrets(_documents(spark, source_dir))
    return _span_report(rows, found, secrets.STRONG, "strong", kind_first=False)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    rows, found = personal_data.find_personal_data(_documents(spark, source_dir))
    return _span_report(rows, found, personal_data.BASE, "base", kind_first=True)


def document_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(_documents(spark, source_dir), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_documents(spark, source_dir), tokenizer)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches, among all embeddings, of every fiftieth one."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def training_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of the labelled documents that are not held out for testing."""
    return labels.where(F.col("toxic").isNotNull() & ~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _held_out() -> Column:
    """A quarter of all documents, by the checksum of their id; none of the rows without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of those not held out."""
    docs = _documents(spark, source_dir)
    model = toxicity.fit(docs, training_labels(spark.read.parquet(f"{source_dir}/labels.parquet")))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one.

    The edited text has its last quarter replaced by the beginning of the next
    document. ``near_documents`` counts the other documents within three bits.
    """
    ranged = succession.ranged(_documents(spark, source_dir)).withColumn("text", whole_text())
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    rows = ranged.select(
        "doc_id", "range", "guest", "text", F.char_length("text").cast("long").alias("n_chars"),
        F.lead("text").over(succession.in_order()).alias("next"),
        F.row_number().over(succession.in_order()).alias("nr")).withColumn("edited", F.concat(
            F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
            F.substring(F.coalesce("next", F.lit("")), F.lit(1), quarter)))
    keys = ["range", "nr", "guest", "doc_id", "n_chars", "edited_sha256"]
    sides = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("side"))
    terms = sides.select(*keys, "side.is_edited", F.explode(fingerprints.term_votes(F.col("side.text"))).alias("term"))
    prints = fingerprints.with_fingerprint(terms, [*keys, "is_edited"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited"))
    following = F.lead("fingerprint").over(W.partitionBy("range").orderBy("nr"))
    found = written(prints.withColumn("next", following).where(~F.col("guest")), "fingerprints")
    own = F.col("fingerprint")
    return found.join(fingerprints.near_counts(found.select("fingerprint")), "fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next")).alias("near_next"),
        F.col("near").alias("near_documents"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all documents; the one with the smallest id is kept."""
    found = written(near_duplicates.near_duplicates(_documents(spark, source_dir)), "groups")
    first = found.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return found.join(first, "group_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts each one's words."""
    docs = _documents(spark, source_dir)
    words = pseudo_likelihood.vocabulary(docs)
    return pseudo_likelihood.score(docs, words, pseudo_likelihood.train(docs, words))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    docs = _documents(spark, source_dir)
    counted = docs.select("doc_id", "text", F.size(line_dedup.lines(whole_text())).cast("long").alias("n_lines"))
    return line_dedup.without_lines(counted, line_dedup.keep_bitmaps(docs, 10)).select(
        "doc_id", "n_lines", F.col("dropped").alias("n_dropped"), F.sha2(whole_text(), 256).alias("kept_sha256"))


def document_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and restored from that."""
    return fill_in_middle.digests(fill_in_middle.pieces(_documents(spark, source_dir)))


def document_manifest(spark: SparkSession, source_dir: str, block: int = merkle.BLOCK) -> DataFrame:
    """Every document's proof that it belongs to the table, tried on texts of which half lost their line ends."""
    docs = _documents(spark, source_dir)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False)) & F.col("text").contains("\n")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("source").alias("grp"), "doc_id", merkle.row_hash(*about, F.col("text")).alias("node"),
        F.when(changed, merkle.row_hash(*about, F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    way = [F.col(c) for c in ("witness", "place", "total", "group_place", "group_total")]
    return merkle.manifest(leaves, ["doc_id"], block).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", F.sha2("witness", 256).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("changed", "node"), *way).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))

"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of source tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import near_duplicates, packing, passages, secrets, spans, toxicity
from ledgerspark.llm.queries import training_labels
from ledgerspark.llm.tables import written


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the changed text."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, accepts."""
    model = toxicity.fit(docs, training_labels(spark.read.parquet(f"{source_dir}/labels.parquet")))
    return docs.where(toxicity.scored(docs, model) < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document already has."""
    return _measured(passages.without_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts with every credential replaced by a mark."""
    return _measured(spans.masked(docs, secrets.find_secrets(docs)[1], "[SECRET]"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's token ids and their place in training sequences of 2048 tokens.

    ``packing.sequences`` joins them to whole sequences.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is stored before the next begins."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return reduce(lambda docs, stage: written(stage[1](spark, docs, source_dir), stage[0]), STAGES, documents)

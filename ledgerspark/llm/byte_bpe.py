"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import models

from ledgerspark.llm.arrow import chunks, slices
from ledgerspark.llm.shingles import text_bytes

# How GPT-2 style vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces whose ids a worker remembers.
CACHED_PIECES = 800_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe(dict):
    """Ids of text pieces, by a file of token ranks; remembers the pieces it has seen."""

    def __init__(self, ranks: bytes):
        super().__init__()
        tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        characters = byte_characters()
        spell = lambda token: "".join(characters[b] for b in token)
        # Two neighbours merge whenever together they are a token, lowest rank first.
        merges = [(spell(t[:i]), spell(t[i:])) for t in sorted(tokens, key=tokens.get)
                  for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens]
        vocabulary = {spell(t): r for t, r in tokens.items()}
        self.model, self.characters = models.BPE(vocabulary, merges), dict(enumerate(characters))
        self.pieces = regex.compile(SPLIT).findall
        # The reversed byte table: each id's bytes.
        byte = {c: b for b, c in enumerate(characters)}
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(byte[c] for c in token)
        self.lengths = np.array([len(b) for b in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        spelled = piece.encode().decode("latin-1").translate(self.characters)
        packed = self[piece] = np.array([t.id for t in self.model.tokenize(spelled)], np.int32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(
            b"".join(map(self.__getitem__, self.pieces(part))) for part in chunks(text)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        length = self.lengths[ids]
        first = np.cumsum(length) - length
        return self.bytes[np.repeat(self.starts[ids] - first, length) + np.arange(length.sum())].tobytes()


@lru_cache(maxsize=2)
def _bpe(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_file(path: str) -> bytes:
    """A vocabulary file's content: a few hundred kilobytes that every task needs."""
    with open(path, "rb") as file:
        return file.read()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate(arrays).astype(np.int32)))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``ids`` and ``starts``: for each token the character of the
    text in which it begins; tokens that split a character share its position. One
    row per row of ``docs``, repeated rows included; a missing text counts as
    empty and has no tokens; other columns are ignored. No special tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in slices(batches, "text"):
            ids = [bpe.encode(t or "") for t in batch["text"].to_pylist()]
            raw, at = text_bytes(batch["text"])
            # Character number of each byte, counted from its own text's start.
            character = np.cumsum((raw & 0xC0) != 0x80) - 1
            length = bpe.lengths[np.concatenate(ids)] if len(raw) else np.zeros(0, int)
            counts = [len(x) for x in ids]
            first = character[np.cumsum(length) - length] if len(raw) else length
            base = np.append(character, 0)[at[:-1]] if len(raw) else at[:-1]
            starts = np.split(first - np.repeat(base, counts), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(ids), _lists(starts)],
                                             ["doc_id", "ids", "starts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids give null.

    Any run of ids can be decoded, also one that begins or ends inside a
    character: the bytes are exact, and ``make_valid_utf8`` turns them into text
    with a replacement sign for each cut character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_file(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in slices(batches, "ids"):
            decoded = [None if ids is None else bpe.decode(ids.values.to_numpy()) for ids in
                       (x if x.is_valid else None for x in batch["ids"])]
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "decoded"]
            names = [n for n in batch.schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    kept = [f for f in encoded.schema if f.name != "decoded"]
    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))

"""Rearrange texts so that a model learns to fill in their middle.

A text is a row of units (a word with the white space before it). Two cuts between
units, drawn from a digest of the document's id, part it into prefix, middle and
suffix. A share of the documents gets the middle moved to the end, behind marks; the
rest stays plain.

No task ever joins a long text's parts: they travel as pieces of whole units, each
with its document and its place in the output. One shuffle brings a document's pieces
together, sorted by place, and digests take them in one by one. Sorting the same
partitions again, by the places that the marks tell, restores the text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrow import slices
from ledgerspark.llm.tables import whole_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PIECE = 1 << 16  # bytes of a piece, unless one unit is longer

KNOWN = ("row", "place", "doc_id", "n", "form", "prefix_chars", "middle_chars")
ABOUT = ", ".join(f"{name} {'string' if name == 'form' else 'long'}" for name in KNOWN)
PIECES = f"{ABOUT}, at long, mark binary, piece binary"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends, in bytes: after every word, and at the end of the text."""
    data = np.frombuffer(text, np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    inner = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    return np.append(inner, len(data)) if len(data) else inner


def _chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _part_pieces(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """``text[start:end]`` in pieces of whole units, or of one long unit's bytes; one at least."""
    while end - start > PIECE:
        last = np.searchsorted(ends, start + PIECE, "right") - 1
        cut = int(ends[last]) if last >= 0 and ends[last] > start else start + PIECE
        yield text[start:cut]
        start = cut
    yield text[start:end]


def _arranged(doc_id: int | None, text: bytes, seed: int, moved: int, suffix_first: int) -> tuple[tuple, list]:
    """What is known about a document's output, and its parts in order, each behind its mark."""
    ends = unit_ends(text)
    n = len(ends)
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    one, two, three, four = struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])
    if not text or three % 100 >= moved or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return (n, "plain", None, None), [(b"", p) for p in _part_pieces(text, ends, 0, len(text))]
    first, last = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    parts = {PREFIX: (0, first), SUFFIX: (last, len(text)), MIDDLE: (first, last)}
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if four % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    pieces = [(b"" if i else mark, piece) for mark in order
              for i, piece in enumerate(_part_pieces(text, ends, *parts[mark]))]
    return (n, form, _chars(text[:first]), _chars(text[first:last])), pieces


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(*more: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([(name, pa.string() if name == "form" else pa.int64()) for name in KNOWN] + list(more))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bool]]:
    """Every piece, with whether it is the last one of its document."""
    held = None
    for batch in batches:
        for row in batch.to_pylist():
            if held is not None:
                yield held, held["row"] != row["row"]
            held = row
    if held is not None:
        yield held, True


def pieces(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """The output of every document in pieces, those of one document sorted and in one partition.

    ``moved`` percent of the documents have their middle moved, ``suffix_first`` percent
    of these begin with the suffix. A missing text counts as empty; empty texts and those
    that hold a mark stay plain. A missing ``doc_id`` draws as an empty one. Repeated rows
    are documents of their own, told apart by ``row``; other columns are ignored.
    """
    # The text decides where a row goes and its number only who it is there, so a task
    # that is run again may number its rows anew.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", whole_text()).alias("place"),
                       F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    schema = _schema(("at", pa.int64()), ("mark", pa.binary()), ("piece", pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for row, place, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                about, parts = _arranged(doc_id, text, seed, moved, suffix_first)
                out += [(row, place, doc_id, *about, at, *part) for at, part in enumerate(parts)]
            yield _table(out, schema)

    return rows.mapInArrow(cut, PIECES).repartition("place").sortWithinPartitions("row", "at")


def texts(ordered: DataFrame) -> DataFrame:
    """``doc_id, form, text``: the whole output of each document of :func:`pieces`."""
    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for row, last in _documents(batches):
            parts += row["mark"], row["piece"]
            if last:
                yield _table([(row["doc_id"], row["form"], b"".join(parts).decode("utf-8", "replace"))], schema)
                parts = []

    return ordered.mapInArrow(joined, "doc_id long, form string, text string")


def digests(ordered: DataFrame) -> DataFrame:
    """SHA-256 of each document's output and of the text restored from it.

    Takes :func:`pieces`; returns one row per document with its id, form, number of
    units, lengths of prefix and middle, ``output_sha256`` and ``restored_sha256``.
    """
    part = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    told = _schema(("at", pa.int64()), ("piece", pa.binary()), ("output_sha256", pa.string()))
    final = _schema(("output_sha256", pa.string()), ("restored_sha256", pa.string()))

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, rank, rows, size = hashlib.sha256(), 0, [], 0
        for row, last in _documents(batches):
            digest.update(row["mark"])
            digest.update(row["piece"])
            rank = part.get(row["mark"], rank)
            known = [row[name] for name in KNOWN]
            rows.append((*known, (rank << 40) + row["at"], row["piece"], None))
            size += len(row["piece"])
            if last:
                rows.append((*known, 1 << 60, b"", digest.hexdigest()))
                digest, rank = hashlib.sha256(), 0
            if size > 64 * PIECE or len(rows) > 8192:
                yield _table(rows, told)
                rows, size = [], 0
        yield _table(rows, told)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, rows = hashlib.sha256(), []
        for row, last in _documents(batches):
            digest.update(row["piece"])
            if last:
                rows.append((*[row[name] for name in KNOWN], row["output_sha256"], digest.hexdigest()))
                digest = hashlib.sha256()
            if len(rows) > 8192:
                yield _table(rows, final)
                rows = []
        yield _table(rows, final)

    back = ordered.mapInArrow(output, f"{ABOUT}, at long, piece binary, output_sha256 string")
    return (back.sortWithinPartitions("row", "at")
            .mapInArrow(restored, f"{ABOUT}, output_sha256 string, restored_sha256 string").drop("row", "place"))

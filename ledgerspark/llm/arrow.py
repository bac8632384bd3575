"""Small helpers for work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

# Characters after which a long text may be cut: a white-space character that
# follows another one never starts a token piece of its own.
CUT = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes, or one row."""
    for batch in batches:
        start, rows = 0, batch.num_rows
        while start < rows:
            step = max(1, min(rows - start, 512))
            while step > 1 and batch[column].slice(start, step).nbytes > limit:
                step //= 2
            yield batch.slice(start, step)
            start += step


def chunks(text: str, size: int = CUT) -> Iterator[str]:
    """Parts of a text that tokenise on their own exactly as they do in the whole.

    Cuts lie between a character and the white space after it, where no match of
    a byte-level split pattern crosses.
    """
    start = 0
    while len(text) - start > size:
        cut = start + size
        while cut < len(text) and not (text[cut].isspace() and not text[cut - 1].isspace()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, most: int, kept: slice) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, in parts that hold all rows of each of their keys.

    A key with more than ``most`` rows comes in several parts, so that memory stays
    bounded; every part after the first begins with the ``kept`` rows of the one before.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        if not len(rows):
            continue
        last = rows[key].to_numpy() == rows[key].iloc[-1]
        if not last.all():
            yield pd.concat([*held, rows[~last]], ignore_index=True)
            held = []
        elif held and held[-1][key].iloc[-1] != rows[key].iloc[-1]:
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(rows[last])
        if sum(map(len, held)) > most:
            run = pd.concat(held, ignore_index=True)
            yield run
            held = [run.iloc[kept]]
    if held:
        yield pd.concat(held, ignore_index=True)

"""Enough tasks for large inputs.

A shuffle has the session's number of partitions, however much goes through it, so the
rows that a task must group, join and sort at once grow with the input. Large inputs are
therefore dealt over more tasks, in proportion to their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Stored input for one task. A few hundred thousand rows of postings or turnover.
TASK_BYTES = 4 << 20
# The optimizer gives at least this for a size that it does not know.
UNKNOWN = 1 << 60


def stored_bytes(df: DataFrame) -> int:
    """Size of the stored tables behind ``df``, by the optimizer's statistics; no job runs for it.

    Tables of unknown size, such as a stream's batch, are left out.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(s for s in sizes if s < UNKNOWN)


def dealt(df: DataFrame, *keys: str, shuffled: bool = False) -> DataFrame:
    """``df`` partitioned by ``keys`` over as many tasks as its size asks for.

    Where the session's shuffle partitions are enough, ``df`` is returned as it is, and
    the next operation shuffles it as usual; with ``shuffled`` it is partitioned even then.
    """
    tasks = -(-stored_bytes(df) // TASK_BYTES)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if tasks > usual:
        return df.repartition(tasks, *keys)
    return df.repartition(*keys) if shuffled else df

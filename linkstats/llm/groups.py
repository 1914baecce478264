"""Comparing the rows of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.llm.storage import store


def meetings(rows: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Bring any two rows of a ``key`` together in one meeting of about ``2 * limit`` rows at most.

    A larger group is dealt into blocks by the hash of ``item``, and each two
    blocks meet apart, so a group is spread over many tasks.  Adds ``meeting``
    (rows come sorted by it), ``block`` and ``across``: whether only rows of
    different blocks are still to be compared there.  Rows alone in their
    group, or without a key, are left out.
    """
    sizes = store(rows.groupBy(key).agg(F.count("*").alias("_size")).where("_size > 1"), "group-sizes")
    blocks = F.ceil(F.col("_size") / limit)
    met = (
        rows.join(sizes, key)
        .withColumn("block", F.when(blocks == 1, 0).otherwise(F.pmod(F.xxhash64(item), blocks)).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("across", F.col("block") != F.col("_other"))
        .withColumn("meeting", F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_size", "_other", key)
    )
    return met.repartition("meeting").sortWithinPartitions("meeting")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "meeting") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that none splits a group."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        cut = int(np.flatnonzero(keys == keys[-1])[0]) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare in each meeting, a bounded number at a time."""
    keys, blocks = table.column("meeting").to_numpy(), table.column("block").to_numpy()
    across = table.column("across").to_numpy()
    for step in range(1, len(keys)):
        a = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(a):
            return
        b = a + step
        due = ~across[a] | (blocks[a] != blocks[b])
        yield a[due], b[due]

"""Comparing the members of groups of any size, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["key", "block", "other_block"]


def in_blocks(rows: DataFrame, weight: str, most: int, details: DataFrame | None = None) -> DataFrame:
    """Deal ``rows`` (key, id, ...) into units that tasks can hold whole, with the
    columns that ``details`` has for each id.

    Each two rows of one key meet in a unit. A key whose ``weight`` adds up to
    more than ``most`` is cut into blocks, and each two blocks make a unit, so no
    unit weighs much more than twice ``most``. Keys with one row are left out,
    since there is nothing to compare. Rows come sorted by unit and id.
    """
    parts = F.greatest(F.ceil(F.sum(weight) / most), F.lit(1)).cast("int")
    sizes = rows.groupBy("key").agg(F.count("*").alias("members"), parts.alias("parts")).where("members > 1")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: (x != F.col("block")) | (F.col("parts") == 1))
    dealt = (
        rows.join(sizes, "key")
        .withColumn("block", own)
        .withColumn("other", F.explode(others))
        .withColumns({"block": F.least("block", "other"), "other_block": F.greatest("block", "other")})
        .drop("members", "parts", "other")
    )
    if details is not None:
        dealt = dealt.join(details, "id")
    return dealt.repartition(*UNIT).sortWithinPartitions(*UNIT, "id")


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit together, from batches sorted by unit."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in UNIT]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(k[start] for k in keys)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def stars(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs (member, first member of its component) of a unit with ``size`` members.

    ``linked(one, others)`` tells which of the others link to the one. A member
    that a component has already reached is compared with no further ones.
    """
    first, left, queue = 0, np.arange(1, size), [0]
    while len(left):
        if not queue:
            first, left = int(left[0]), left[1:]
            queue = [first]
            continue
        hit = linked(queue.pop(), left)
        reached = left[hit].tolist()
        left = left[~hit]
        queue += reached
        yield from ((x, first) for x in reached)

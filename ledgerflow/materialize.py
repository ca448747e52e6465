"""Compute an intermediate table once when several branches of a plan read it.

Spark shares work between two branches of a plan only when their subtrees are
identical after optimisation, and pruning or inferred filters usually make
them differ. An expensive intermediate read by several branches (windowed
statement lines, records, parsed statements) is therefore persisted, in
memory with spill to disk. A lost executor only costs a recomputation of
its partitions from lineage. Long runs that must cut lineage write their
stages as tables instead (see ``ledgerflow.plans.month_end``).

Spark keys cached data by plan, so pipelines built again over the same
inputs share one cache instead of adding to it; ``release_all`` drops every
cache taken here, after which a table is recomputed if it is used again.
"""

from __future__ import annotations

from collections import deque

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_held: deque[DataFrame] = deque()


def reuse(df: DataFrame) -> DataFrame:
    """``df`` persisted so that every branch reading it shares one computation."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _held.append(cached)
    return cached


def release_all() -> None:
    """Drop every cache taken by ``reuse``."""
    while _held:
        _held.popleft().unpersist()

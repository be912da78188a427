"""Joins to small tables with a checked size.

A side is broadcast only after its size is measured; beyond the limit the join stays a
shuffle join, which adaptive execution may still convert or split at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.workspace import shared_root

# Largest dimension broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(small)`` when it has at most ``limit`` rows, else ``small`` unchanged."""
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def settled(lookup: DataFrame) -> DataFrame:
    """``lookup`` computed once, written to the shared folder and read back.

    Its bytes are then known when a join with it is planned: below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the large side is not shuffled;
    above, both sides are.
    """
    path = f"{shared_root(lookup.sparkSession)}/farelens/lookups/{uuid.uuid4().hex}"
    lookup.write.parquet(path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)

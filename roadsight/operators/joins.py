"""Joins of fact rows to small dimension tables.

Derived dimensions (road slab segments, calibration transforms, per-camera
areas) are computed once per join and written to the checkpoint folder, so
measuring them does not compute them twice. A dimension is broadcast only if
its measured size allows it; otherwise Spark picks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.session import cut_lineage

BROADCAST_BYTES = 64 << 20


def dimension_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` when its rows take at most ``max_bytes`` as text.

    Nothing outlives the join: the next one reads the dimension's sources
    again and sees their changes. Streaming facts are joined the same way
    (stream-static join).
    """
    dim = cut_lineage(dim)
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return fact.join(F.broadcast(dim) if size <= max_bytes else dim, on, how)

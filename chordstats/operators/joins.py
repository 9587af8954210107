"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_join(big: DataFrame, small: DataFrame, on, how: str, *,
                 max_broadcast_rows: int) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at most
    ``max_broadcast_rows`` rows.

    ``small`` should be cheap to count (checkpointed or a small aggregate).  Beyond the bound
    the join is left to a shuffle join, where adaptive execution splits skewed partitions.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(side, on, how)

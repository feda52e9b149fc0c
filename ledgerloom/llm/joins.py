"""Choose between a broadcast and a shuffle by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df``, computed once and kept in the checkpoint folder, with a broadcast hint up to ``most_rows``.

    Larger frames carry no hint, so Spark joins them by a shuffle.
    """
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= most_rows else kept

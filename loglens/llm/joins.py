"""Joins of wide rows, such as whole texts, with narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many narrow rows go to every task; beyond it both sides are shuffled.
SENT_ROWS = 500_000


def join_narrow(wide: DataFrame, narrow: DataFrame, on: str, how: str) -> DataFrame:
    """Join with a checkpointed table of few bytes a row, and leave the wide rows where they are if its size allows."""
    return wide.join(F.broadcast(narrow) if narrow.count() <= SENT_ROWS else narrow, on, how)

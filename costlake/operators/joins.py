"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension rows above which a side is shuffled instead of broadcast.  A tenancy
# has thousands of compartments; the limit keeps a broadcast well under 100 MB
# even with 4000-byte paths.
BROADCAST_ROW_LIMIT = 20_000


def bounded_broadcast(small: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when ``row_bound`` (an upper bound of its rows) is within ``limit``.

    Otherwise the side is left to a shuffle join, and adaptive execution may
    still convert it at run time from the measured size.
    """
    return F.broadcast(small) if row_bound <= limit else small


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str] | tuple[str, ...]) -> Column:
    """Join condition that treats NULL as equal to NULL on every column."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond

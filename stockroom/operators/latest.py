"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right, NULL lowest).

    Remaining ties go to the greatest values of the other columns, so the
    choice is deterministic. This is an aggregation, not a window: partial
    aggregation reduces a hot key to one row per input partition before the
    shuffle, so a key holding a large share of the rows does not load one task.
    NULL keys form one group, as in ``GROUP BY``. Columns of ``order`` that are
    given by name are carried once, others besides the row.
    """
    named = [o for o in order if isinstance(o, str)]
    payload = [c for c in df.columns if c not in [*keys, *named]]
    ranked = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*named, *payload]]).select(*df.columns)

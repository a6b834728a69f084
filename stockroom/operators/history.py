"""Type-2 history: versions with validity intervals, current flags and merges.

A version of a business key is valid over the half-open interval
``[effective_from, effective_to)``; the last version is open to ``OPEN_END``.
A version is current when ``effective_from <= as_of < effective_to``, so a
version dated in the future is not current yet and its predecessor still is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import open_end, utc_timestamp
from stockroom.operators.keys import max_key, number_rows
from stockroom.operators.sequence import with_next, with_previous


def mark_changes(rows: DataFrame, keys: Sequence[str] | str, from_col: str, tracked: Sequence[str],
                 out: str = "_change") -> DataFrame:
    """Add ``out``: true for a key's first row or a row whose tracked values differ from
    the previous row's (NULL equals NULL, text compared exactly)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    prev = with_previous(rows, keys, from_col, list(tracked), prefix="_prev_")
    change = F.col(f"_prev_{from_col}").isNull()
    for c in tracked:
        change = change | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return prev.withColumn(out, change).drop(*[f"_prev_{c}" for c in [from_col, *tracked]])


def compact_history(rows: DataFrame, key: str, tracked: Sequence[str],
                    from_col: str = "effective_from") -> DataFrame:
    """Drop each row whose tracked values equal the previous row's of the same key.

    NULL equals NULL and text compares exactly, so A, B, A stays three rows.
    """
    return mark_changes(rows, key, from_col, tracked).where(F.col("_change")).drop("_change")


def close_versions(versions: DataFrame, key: str, as_of, from_col: str = "effective_from",
                   to_col: str = "effective_to", flag_col: str = "current_flag") -> DataFrame:
    """Set each version's end to the next version's start (or the open end) and its current flag."""
    as_of_col = utc_timestamp(as_of) if not isinstance(as_of, Column) else as_of
    nexts = with_next(versions, [key], from_col, "_next_from")
    return (nexts.withColumn(to_col, F.coalesce(F.col("_next_from"), open_end())).drop("_next_from")
            .withColumn(flag_col, (F.col(from_col) <= as_of_col) & (as_of_col < F.col(to_col))))


def merge_history(target: DataFrame, history: DataFrame, key: str, tracked: Sequence[str],
                  key_col: str, as_of, touched: DataFrame | None = None,
                  from_col: str = "effective_from", attributes: Sequence[str] | None = None,
                  above: int | None = None) -> DataFrame:
    """Merge source history into a stored type-2 dimension and return the new dimension.

    ``history`` holds all known source rows (one per key and ``from_col``) of
    the keys to refresh; ``touched`` (a frame with column ``key``) limits the
    refresh to the keys a batch delivered, all keys of ``history`` otherwise.
    Each touched key gets the timeline a full build would give, with one
    exception: a stored version is never dropped and keeps its surrogate key,
    while a source row at a stored start replaces its attributes. New versions
    get keys above every key in use (or ``above``, where ``target`` is only a part
    of the dimension). Untouched keys stay as stored, apart from
    their current flags, which follow ``as_of``. Merging the same input again
    changes nothing.
    """
    attributes = list(attributes or tracked)
    out_cols = [key_col, key, *attributes, from_col, "effective_to", "current_flag"]
    if touched is None:
        touched = history.select(key).distinct()
    else:
        touched = touched.select(key).distinct()
    source = history.join(touched, key, "left_semi").select(key, *attributes, from_col)
    stored = target.select(key_col, key, *attributes, from_col).join(touched, key, "left_semi")
    untouched = target.join(touched, key, "left_anti").select(key_col, key, *attributes, from_col)

    stored_starts = stored.select(key, from_col, F.col(key_col).alias("_stored_key"))
    marked = mark_changes(source, key, from_col, tracked).join(stored_starts, [key, from_col], "left")
    kept = marked.where(F.col("_change") | F.col("_stored_key").isNotNull()).drop("_change")
    orphans = (stored.join(source.select(key, from_col), [key, from_col], "left_anti")
               .withColumnRenamed(key_col, "_stored_key"))
    timeline = kept.unionByName(orphans)

    base = max_key(target, key_col) if above is None else above
    fresh = number_rows(timeline.where(F.col("_stored_key").isNull()).drop("_stored_key"),
                        [key, from_col], key_col, start=base)
    kept_keys = timeline.where(F.col("_stored_key").isNotNull()).withColumnRenamed("_stored_key", key_col)
    refreshed = kept_keys.unionByName(fresh).unionByName(untouched)
    return close_versions(refreshed, key, as_of, from_col=from_col).select(*out_cols)


def build_history(history: DataFrame, key: str, tracked: Sequence[str], key_col: str, as_of,
                  from_col: str = "effective_from", attributes: Sequence[str] | None = None) -> DataFrame:
    """A type-2 dimension built from scratch; the same as ``merge_history`` into an empty target."""
    attributes = list(attributes or tracked)
    numbered = number_rows(compact_history(history.select(key, *attributes, from_col), key, tracked, from_col), [key, from_col], key_col)
    return close_versions(numbered, key, as_of, from_col=from_col).select(
        key_col, key, *attributes, from_col, "effective_to", "current_flag")


def joint_history(first: DataFrame, second: DataFrame, key: str, first_col: str, second_col: str) -> DataFrame:
    """Two histories of the same keys as one: spans in which neither changes, with a column of each.

    One lookup in the joint history replaces two in a row, so a large table is
    shuffled and joined once. Versions of a key leave no gaps, so the last one
    that started is valid.
    """
    starts = first.select(key, "effective_from", first_col).unionByName(
        second.select(key, "effective_from", second_col), allowMissingColumns=True)
    starts = starts.groupBy(key, "effective_from").agg(F.max(first_col).alias(first_col), F.max(second_col).alias(second_col))
    order = Window.partitionBy(key).orderBy("effective_from")
    latest = lambda column: F.last(column, ignorenulls=True).over(order).alias(column)
    spans = starts.select(key, "effective_from", F.coalesce(F.lead("effective_from").over(order), open_end()).alias("effective_to"),
                          latest(first_col), latest(second_col))
    # The window leaves the spans partitioned by key. Adaptive execution splits a hot key only
    # between two shuffles, so the spans, which are few, are dealt out anew before a lookup shuffles them.
    return spans.hint("rebalance")


def version_at(facts: DataFrame, dim: DataFrame, key: str, at: str, take: dict[str, str],
               from_col: str = "effective_from", to_col: str = "effective_to") -> DataFrame:
    """Left-join each row to the version of its ``key`` valid at timestamp column ``at``.

    An equi-join on the business key with the interval as a join condition;
    versions of a key do not overlap, so each row matches at most once and the
    row count is kept. ``take`` maps dimension columns to output names.
    """
    d = dim.select(F.col(key).alias("_vk"), F.col(from_col).alias("_vf"), F.col(to_col).alias("_vt"),
                   *[F.col(src).alias(dst) for src, dst in take.items()])
    cond = (F.col(key) == F.col("_vk")) & (F.col("_vf") <= F.col(at)) & (F.col(at) < F.col("_vt"))
    return facts.join(d, cond, "left").drop("_vk", "_vf", "_vt")


def current_versions(dim: DataFrame, flag_col: str = "current_flag") -> DataFrame:
    """The current version of each business key."""
    return dim.where(F.col(flag_col))


def versions_at(dim: DataFrame, at, from_col: str = "effective_from",
                to_col: str = "effective_to") -> DataFrame:
    """The version of each business key valid at instant ``at``; keys not yet started are absent."""
    at_col = utc_timestamp(at) if not isinstance(at, Column) else at
    return dim.where((F.col(from_col) <= at_col) & (at_col < F.col(to_col)))


def replay_batches(history: DataFrame, key: str, tracked: Sequence[str], key_col: str, as_of,
                   batch: str, from_col: str = "effective_from",
                   attributes: Sequence[str] | None = None) -> DataFrame:
    """The dimension that merging the batches one by one, oldest first, into an empty target gives.

    ``history`` holds all source rows, each tagged with the ordered ``batch``
    (a date, e.g. the delivery month) it arrived in. A sequential load keeps
    every row that survived any merge: for a key touched by batches m1 < m2 < ...,
    the versions are the union over those batches of the rows that differ from
    their predecessor among the key's rows delivered up to that batch. This
    computes that union in one pass instead of one job per batch: each row is
    paired with the later batches that touched its key (at most the number of
    batches), compared with its predecessor per batch, and kept if it ever
    survived. Keys are numbered batch by batch, so a later batch's versions get
    larger keys, as in a sequential load. Merging any batch again with
    ``merge_history`` changes nothing.
    """
    attributes = list(attributes or tracked)
    rows = history.select(key, *attributes, from_col, batch)
    touched = rows.select(key, F.col(batch).alias("_m")).distinct()
    paired = rows.join(touched, key).where(F.col(batch) <= F.col("_m"))
    survivors = mark_changes(paired, [key, "_m"], from_col, tracked, out="_survives")
    first_kept = (survivors.where(F.col("_survives"))
                  .groupBy(key, from_col).agg(F.min("_m").alias("_first")))
    versions = rows.join(first_kept, [key, from_col]).drop(batch)
    numbered = number_rows(versions, [key, from_col], "_n")
    # Batch ordinal (days since epoch of the batch date) in the high bits keeps later batches' keys larger.
    keyed = numbered.withColumn(
        key_col, (F.unix_date(F.col("_first").cast("date")).cast("long") * F.lit(1 << 32) + F.col("_n")))
    return close_versions(keyed.drop("_first", "_n"), key, as_of, from_col=from_col).select(
        key_col, key, *attributes, from_col, "effective_to", "current_flag")

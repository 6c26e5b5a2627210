"""Table maintenance: upserts, cursor merges, change feeds, range reloads, schema sync.

All are pure DataFrame functions: they return the new table, and the caller
writes it to a new location (never over a path the plan is still reading).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import desc_last, latest_per_key


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``.

    Matched rows take only ``update_cols`` from the source (all non-key
    columns when None), NULLs included; new keys insert whole; other rows
    stay. A full outer join with presence flags keeps NULL updates, which
    ``coalesce`` would lose.
    """
    keys = list(keys)
    cols = [c for c in target.columns]
    update = set(update_cols) if update_cols is not None else set(cols) - set(keys)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols if c not in keys], F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols if c not in keys], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
            continue
        from_source = F.col("_in_s") & (F.col("_in_t").isNull() | F.lit(c in update))
        out.append(F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    return j.select(*out)


def incremental_merge(target: DataFrame | None, source: DataFrame, keys: Sequence[str], cursor: str, lookback=None) -> DataFrame:
    """Cursor merge: take source rows with ``cursor`` above the target's maximum and replace by key.

    An empty or missing target loads everything. Rows at or below the cursor
    are skipped (late versions are lost unless ``lookback`` widens the window).
    """
    if target is None:
        return source
    # As text, since a Python datetime would be read in the time zone of the machine it is on.
    high = target.agg(F.max(cursor).cast("string")).first()[0]
    if high is None:
        return source
    bound = F.lit(high).cast(target.schema[cursor].dataType)
    if lookback is not None:
        bound = bound - lookback
    fresh = source.where(F.col(cursor) > bound)
    fresh = latest_per_key(fresh, list(keys), [desc_last(cursor)])
    kept = target.join(fresh.select(*keys), list(keys), "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def latest_changes(stored: DataFrame | None, changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Change-data capture: per key, the change with the highest ``seq``, deletes included.

    ``stored`` is an earlier result (None on the first run). Because a deleted
    key stays as a marked row with its sequence, older changes that arrive
    late or are replayed never bring it back. Readers take ``current_rows``.
    """
    rows = changes if stored is None else stored.unionByName(changes)
    return latest_per_key(rows, [key], [desc_last(seq)])


def current_rows(stored: DataFrame, op: str, delete_value: str = "D") -> DataFrame:
    """The rows of a stored change table that are not deleted."""
    return stored.where(F.col(op) != delete_value)


def sync_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """Reshape ``target`` to ``source``'s columns: new ones as typed NULLs, removed ones dropped, types adopted."""
    tcols = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in tcols else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in source.schema.fields
    ])


def refresh_groups(summary: DataFrame, fact_after: DataFrame, changed_keys: DataFrame, group_cols: Sequence[str], aggregate) -> DataFrame:
    """Recompute only the summary groups touched by changed rows.

    ``changed_keys`` holds the group values the change left or entered.
    Untouched groups are kept as stored; touched ones are re-aggregated from
    ``fact_after`` restricted to those groups; groups left empty disappear.
    """
    cond = [summary[g].eqNullSafe(changed_keys[g]) for g in group_cols]
    kept = summary.join(changed_keys, cond, "left_anti")
    fcond = [fact_after[g].eqNullSafe(changed_keys[g]) for g in group_cols]
    touched_rows = fact_after.join(changed_keys, fcond, "left_semi")
    return kept.unionByName(aggregate(touched_rows))

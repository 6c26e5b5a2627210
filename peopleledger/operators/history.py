"""Type-2 history: validity intervals per version and merges that keep old keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .keys import assign_keys

OPEN_END = _dt.date(9999, 12, 31)


def build_versions(versions: DataFrame, id_col: str, start_col: str, end_col: str = "scd_end_date", current_col: str = "is_current") -> DataFrame:
    """Close each version at the next one's start; the last is open-ended and current.

    Intervals are half-open [start, end). The window is per entity, so only
    one entity's versions meet in a task.
    """
    w = Window.partitionBy(id_col).orderBy(start_col)
    nxt = F.lead(start_col).over(w)
    return versions.withColumn(end_col, F.coalesce(nxt, F.lit(OPEN_END))).withColumn(current_col, nxt.isNull())


def scd2_merge(existing: DataFrame, updates: DataFrame, id_col: str, start_col: str, key_col: str,
               end_col: str = "scd_end_date", current_col: str = "is_current") -> DataFrame:
    """Merge new versions into a history table without renumbering old versions.

    Only entities named in ``updates`` are rebuilt; a version already present
    for the same (id, start) is replaced by the update's values but keeps its
    key. New versions get keys above every existing key. Rerunning with the
    same updates gives the same table.
    """
    attrs = [c for c in updates.columns if c not in (end_col, current_col, key_col)]
    touched = updates.select(id_col).distinct()
    keep = existing.join(touched, id_col, "left_anti")
    old = existing.join(touched, id_col, "left_semi")
    old_versions = old.select(*attrs).join(updates.select(id_col, start_col), [id_col, start_col], "left_anti")
    rebuilt = build_versions(old_versions.unionByName(updates.select(*attrs)), id_col, start_col, end_col, current_col)
    old_keys = old.select(id_col, start_col, key_col)
    with_old = rebuilt.join(old_keys, [id_col, start_col], "left")
    prev_max = existing.agg(F.max(key_col)).first()[0] or 0
    new_keys = assign_keys(with_old.where(F.col(key_col).isNull()).select(id_col, start_col), [id_col, start_col], "_new_key", start_after=prev_max)
    merged = with_old.join(new_keys, [id_col, start_col], "left").withColumn(key_col, F.coalesce(key_col, "_new_key")).drop("_new_key")
    return keep.unionByName(merged).select(*existing.columns)

"""Tell which records belong to one person, and remove a person from all tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.table_store import Load, TableStore
from .components import connected_components


def plain_text(name: str) -> Column:
    """Lower-cased text without surrounding spaces and tabs; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(F.col(name), F.lit(" \t"))), F.lit(""))


def digits_only(name: str) -> Column:
    return F.nullif(F.regexp_replace(name, "[^0-9]", ""), F.lit(""))


def resolve_identities(records: DataFrame, id_col: str, evidence: Sequence[Sequence[Column]], path: str) -> DataFrame:
    """The person behind each record: ``person_id``, the least id among the person's records, and ``record_count``.

    Records are linked when they agree in every column of one item of
    ``evidence``; a NULL agrees with nothing. Links chain. Each record is linked
    to the least one that shares its value, so a value held by very many
    records gives as many links, not their square. Steps are written below ``path``.
    """
    ids = records.select(F.col(id_col).alias("id"), *(F.when(reduce(Column.__and__, (c.isNotNull() for c in columns)), F.concat_ws("\n", F.lit(str(i)), *columns)).alias(f"e{i}") for i, columns in enumerate(evidence))).distinct()
    held = ids.select("id", F.explode(F.array_compact(F.array(*(f"e{i}" for i in range(len(evidence)))))).alias("value")).distinct()
    least = held.groupBy("value").agg(F.min("id").alias("least"), F.count("*").alias("holders")).where("holders > 1")
    links = held.join(least, "value").select(F.col("id").alias("a"), F.col("least").alias("b"))
    roots = connected_components(links, path)
    persons = ids.select("id").distinct().join(roots.withColumnRenamed("node", "id"), "id", "left").select(F.col("id").alias(id_col), F.coalesce("root", "id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("record_count")), "person_id").select(id_col, "person_id", "record_count")


def erase_persons(store: TableStore, request: str, persons: DataFrame, id_col: str, tables: Mapping[str, str]) -> bool:
    """Remove all rows of some persons from stored tables, and log what was removed.

    ``persons`` maps ``person_id`` to ids. ``tables`` names the column of the log
    that counts each table's rows. All tables are switched at once. The log, kept
    as the table ``erasures``, has a row per person and request that removed anything.
    """

    def steps(load: Load) -> None:
        listed = load.write("erasure_request", lambda: persons.select("person_id", id_col).distinct())
        removed = None
        for name, count_col in tables.items():
            rows = load.before[name]
            load.write(name, lambda: rows.join(listed, id_col, "left_anti").select(rows.columns))
            found = rows.select(id_col).join(listed, id_col).groupBy("person_id", id_col).agg(F.count("*").alias(count_col))
            removed = found if removed is None else removed.join(found, ["person_id", id_col], "full")
        logged = removed.groupBy("person_id").agg(F.count("*").alias("ids"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in tables.values()))
        logged = logged.select(F.lit(request).alias("request"), "*")
        earlier = load.before.get("erasures")
        load.write("erasures", lambda: logged if earlier is None else earlier.unionByName(logged))
        for name, rows in load.before.items():
            if name not in (*tables, "erasures", "erasure_request"):
                load.write(name, lambda: rows)

    return store.run(request, steps)

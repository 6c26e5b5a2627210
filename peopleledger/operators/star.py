"""Facts linked to their dimensions by surrogate keys that stay the same from load to load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import fits_broadcast
from .keys import extend_key_map


@dataclass(frozen=True)
class Validity:
    """Half-open validity of dimension rows, and the fact's date that must lie in it."""

    start: str
    end: str
    fact_date: str


def with_stable_keys(dimension: DataFrame, natural_key: Sequence[str], key_name: str, stored: DataFrame | None = None) -> DataFrame:
    """The dimension with a key per natural key; keys in ``stored``, an earlier load of it, are kept.

    New keys go above all stored ones. Rows with a NULL in their natural key have no key.
    """
    rows = dimension.drop(key_name)
    known = rows.dropna(subset=list(natural_key))
    earlier = None if stored is None else stored.where(F.col(key_name).isNotNull())
    return rows.join(extend_key_map(earlier, known, natural_key, key_name), list(natural_key), "left")


def link(fact: DataFrame, dimension: DataFrame, key_name: str, member: str, fact_id: Column, validity: Validity | None = None) -> DataFrame:
    """Add the key of the dimension row whose ``member`` equals ``fact_id``; no fact row is lost or repeated.

    ``member`` must be unique in the dimension, or within ``validity`` on any
    date. Facts without a match get NULL. A small dimension is broadcast; a
    larger one is hashed part by part, so that facts need no sorting.
    """
    c = F.col
    columns = [c(member).alias("_member"), c(key_name)]
    if validity:
        columns += [c(validity.start).alias("_start"), c(validity.end).alias("_end")]
    rows = dimension.where(c(key_name).isNotNull()).select(*columns)
    match = fact_id == c("_member")
    if validity:
        match = match & (c("_start") <= c(validity.fact_date)) & (c(validity.fact_date) < c("_end"))
    rows = F.broadcast(rows) if fits_broadcast(rows) else rows.hint("shuffle_hash")
    return fact.join(rows, match, "left").select(*fact.columns, key_name)


def date_key(date: Column) -> Column:
    """A date as the number yyyymmdd."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")


def key_usage(fact: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """How many fact rows hold each value of each key, from one scan of the key columns."""
    pairs = F.array(*[F.struct(F.lit(name).alias("key_name"), F.col(name).cast("bigint").alias("key_value")) for name in key_names])
    return fact.select(F.inline(pairs)).groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("fact_rows"))

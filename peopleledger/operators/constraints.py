"""Declared column constraints and defaults of a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnConstraints:
    """Required columns, greatest text lengths in characters, and accepted values."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def rules(self, columns: Iterable[str]) -> dict[tuple[str, str], Column]:
        """A column that is true on a breaking row, for each (column, rule) over ``columns``; NULL breaks only ``not_null``."""
        present = set(columns)
        broken = {(c, "not_null"): F.col(c).isNull() for c in self.not_null}
        broken |= {(c, "max_length"): F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in self.max_length.items()}
        broken |= {(c, "values"): F.coalesce(~F.col(c).isin(list(v)), F.lit(False)) for c, v in self.values.items()}
        return {key: rule for key, rule in broken.items() if key[0] in present}


def count_violations(df: DataFrame, constraints: ColumnConstraints) -> DataFrame:
    """Rows of ``df`` that break each rule, counted in one pass: column_name, rule, violations."""
    rules = constraints.rules(df.columns)
    totals = df.agg(*[F.count_if(broken).alias(f"{column}.{rule}") for (column, rule), broken in rules.items()])
    counted = [F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"`{column}.{rule}`").alias("violations")) for column, rule in rules]
    return totals.select(F.inline(F.array(*counted)))


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns that ``df`` omits with their default; a NULL in a column it has stays NULL."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})

"""Counts the rows of several tables by key in one shuffle.

A table may own a key (its rows should hold each value once) and refer to keys of others.
Every row is tagged with each key that it owns or refers to, and one grouping by key then
answers all questions about repeats and orphans together.  Each table is read once, however
many keys it has a part in, and equal keys are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.profile import union_all


@dataclass(frozen=True)
class TableKeys:
    """The part a table has: columns by the name of the key, and rules by name.

    A rule is a key of its own whose rows are those where the condition holds.
    """
    rows: DataFrame
    owns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    refers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rules: Mapping[str, Column] = field(default_factory=dict)


def _tag(name: str, columns: Sequence[str], owned: int) -> Column:
    # As text, so that keys of all types share a column; NULL parts stay NULL and equal each other.
    parts = F.array(*[F.col(c).cast("string") for c in columns]).cast("array<string>")
    return F.struct(F.lit(name).alias("name"), parts.alias("value"), F.lit(owned).alias("owned"), F.lit(1 - owned).alias("referred"))


def key_census(tables: Sequence[TableKeys]) -> DataFrame:
    """(``name``, ``value``, ``owned``, ``referred``): for each value of each key, the rows that
    own it and those that refer to it."""
    tagged = []
    for table in tables:
        tags = [_tag(name, columns, 1) for name, columns in table.owns.items()]
        tags += [_tag(name, columns, 0) for name, columns in table.refers.items()]
        tags += [F.when(broken, _tag(name, [], 1)) for name, broken in table.rules.items()]
        # Rules that a row does not break give rows without a name. They are dropped here and not inside
        # the array, since Spark does not compile what a higher-order function works on.
        tagged.append(table.rows.select(F.inline(F.array(*tags))).where("name is not null"))
    return union_all(tagged).groupBy("name", "value").agg(F.sum("owned").alias("owned"), F.sum("referred").alias("referred"))


def key_facts(census: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row for each key in ``names``, also where no table has a row of it:

    ``owned_rows``; ``surplus_rows``, owning rows beyond the first of each value;
    ``repeated_keys``, values that several rows own; ``referring_rows``; and ``orphan_rows``,
    referring rows whose value no row owns.
    """
    owned, referred = F.col("owned"), F.col("referred")
    measures = {"owned_rows": owned, "surplus_rows": F.greatest(owned - 1, F.lit(0)), "repeated_keys": (owned > 1).cast("int"),
                "referring_rows": referred, "orphan_rows": F.when(owned == 0, referred)}
    sums = {f"{i}_{measure}": F.coalesce(F.sum(F.when(F.col("name") == name, value)), F.lit(0)).cast("bigint")
            for i, name in enumerate(names) for measure, value in measures.items()}
    facts = [F.struct(F.lit(name).alias("name"), *[F.col(f"{i}_{measure}").alias(measure) for measure in measures])
             for i, name in enumerate(names)]
    return census.agg(*[total.alias(name) for name, total in sums.items()]).select(F.inline(F.array(*facts)))

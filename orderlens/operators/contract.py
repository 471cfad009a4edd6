"""Column contracts: check that a frame carries the columns a step needs, before any work."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(KeyError):
    """Raised when a step's input lacks required columns; the message names every one."""


def column_report(sites: Mapping[str, tuple[Sequence[str], Sequence[str]]]) -> list[tuple[str, str, bool]]:
    """(site, column, present) for each site given as (available columns, required columns).

    Names compare exactly (case matters); extra columns are ignored.  Uses schemas only.
    """
    rows = []
    for site, (available, required) in sites.items():
        have = set(available)
        rows.extend((site, col, col in have) for col in required)
    return rows


def require_columns(df: DataFrame | Sequence[str], required: Sequence[str], site: str = "input") -> None:
    """Fail before reading data, naming every required column absent from ``df``."""
    available = df.columns if isinstance(df, DataFrame) else list(df)
    missing = [c for c in required if c not in set(available)]
    if missing:
        raise MissingColumnsError(f"{site} is missing required columns: {', '.join(missing)}")


def report_frame(spark: SparkSession, rows: list[tuple[str, str, bool]]) -> DataFrame:
    return spark.createDataFrame(rows, "site string, column_name string, present boolean")


def snake_case(name: str) -> str:
    """Column name in lower snake case: 'Order Item-ID' -> 'order_item_id'."""
    import re

    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()


def conform(df: DataFrame, schema) -> DataFrame:
    """Standardise names to snake case and cast to ``schema`` by name; bad values become NULL.

    Declared columns missing from ``df`` are added as NULL; undeclared ones are dropped.
    """
    from pyspark.sql import functions as F

    by_name = {snake_case(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)

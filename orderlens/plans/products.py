"""Product catalogue cleaning: normalised categories, median-filled gaps, an imputation flag."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import normalize_label
from orderlens.operators.quantiles import exact_percentiles
from orderlens.schemas import CLEAN_PRODUCT_COLUMNS, PRODUCT_INT_COLUMNS, PRODUCT_NUMERIC_COLUMNS


def _round_half_up(x: float | None) -> float | None:
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def fill_values(products: DataFrame) -> dict[str, float | None]:
    """The exact median of each numeric column over all products; integer columns rounded half up."""
    medians = exact_percentiles(products, PRODUCT_NUMERIC_COLUMNS, 0.5)
    return {c: (_round_half_up(v) if c in PRODUCT_INT_COLUMNS else v) for c, v in medians.items()}


def clean_products(products: DataFrame, fills: dict[str, float | None] | None = None) -> DataFrame:
    """One row per product: normalised category, NULL numerics filled with medians, ``is_imputed``.

    Zero or negative sizes are kept so that enrichment can flag them.  The medians are
    a few scalars computed by distributed passes and applied as literals.
    """
    fills = fill_values(products) if fills is None else fills
    imputed = F.lit(False)
    for c in PRODUCT_NUMERIC_COLUMNS:
        imputed = imputed | F.col(c).isNull()
    filled = {}
    for c in PRODUCT_NUMERIC_COLUMNS:
        dtype = products.schema[c].dataType
        value = fills.get(c)
        fill = F.lit(value).cast(dtype) if value is not None else F.lit(None).cast(dtype)
        filled[c] = F.coalesce(F.col(c), fill)
    return (products.withColumn("is_imputed", imputed)
            .withColumns(filled)
            .withColumn("product_category_name", normalize_label("product_category_name"))
            .select(*CLEAN_PRODUCT_COLUMNS))


def imputation_report(products: DataFrame, fills: dict[str, float | None] | None = None) -> DataFrame:
    """Per numeric column: the fill value and how many products it filled; plus an 'any' row."""
    fills = fill_values(products) if fills is None else fills
    counts = products.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PRODUCT_NUMERIC_COLUMNS],
        F.count_if(F.greatest(*[F.col(c).isNull() for c in PRODUCT_NUMERIC_COLUMNS])).alias("any"))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.lit(fills.get(c)).cast("double").alias("fill_value"),
                              F.col(c).cast("bigint").alias("imputed_rows"))
                     for c in PRODUCT_NUMERIC_COLUMNS + ["any"]])
    return counts.select(F.inline(rows))


def normalize_categories(products: DataFrame) -> DataFrame:
    """Per distinct raw category text (NULL one row): its normalised code and product count."""
    return (products.groupBy(F.col("product_category_name").alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("products"))
            .select("raw_category", normalize_label("raw_category").alias("normalized_category"), "products"))


def translate_categories(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each cleaned category with its English label, falling back to the code itself."""
    counts = clean.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    labels = lookup.select("product_category_name", "product_category_name_english").dropDuplicates(
        ["product_category_name"])
    joined = counts.join(labels, "product_category_name", "left")
    return joined.select(
        "product_category_name", "products",
        F.coalesce("product_category_name_english", "product_category_name").alias("product_category_name_english"),
        F.col("product_category_name_english").isNotNull().alias("translated"))


def untranslated_category_revenue(category_totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Categories the lookup cannot label, with the revenue and lines they carry.

    ``category_totals`` is the per-category revenue of order lines.
    """
    codes = lookup.select("product_category_name").distinct()
    return (category_totals.join(codes, "product_category_name", "left_anti")
            .select("product_category_name", "category_revenue", "items_sold"))

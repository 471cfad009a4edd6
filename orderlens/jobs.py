"""Runnable jobs: each takes a SparkSession and a dataset root holding the raw shop tables
(``<root>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs whose purpose is to
write (published tables, staging, CSV) write under an output root taken from the
session setting ``spark.orderlens.output.root``; when that is unset they use a folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import keys as K
from orderlens.operators.contract import report_frame
from orderlens.operators.joins import orphan_count
from orderlens.operators import profile as prof
from orderlens.operators.quantiles import approx_percentiles
from orderlens.plans import cleaning, customers, enrichment, forecasts, insights, products, publish, reports, staging, validation
from orderlens.schemas import RAW_TABLES, TABLE_KEYS
from orderlens.session import ensure_checkpoint_dir, materialize
from orderlens.sources import raw as raw_src
from orderlens.sources.catalog import DEFAULT_DATABASE, qualified
from orderlens.sources.files import read_csv

OUTPUT_ROOT_CONF = "spark.orderlens.output.root"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: the configured root, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/orderlens-output"
        spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def _raw(spark: SparkSession, root: str) -> raw_src.RawTables:
    return raw_src.RawTables(spark, root)


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: raw_src.read_stored(spark, root, t) for t in RAW_TABLES}


def _declared(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: raw_src.read_raw(spark, root, t) for t in RAW_TABLES}


# ---------------------------------------------------------------- ingest and profiling

def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    return raw_src.raw_ingest(spark, root=root)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return prof.table_shape(_stored(spark, root))


def column_types(spark: SparkSession, root: str) -> DataFrame:
    return prof.column_types(spark, _stored(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.null_counts(_stored(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return prof.duplicate_rows(_stored(spark, root))


def leading_key_probe(spark: SparkSession, root: str) -> DataFrame:
    return prof.leading_key_probe(_stored(spark, root))


def top_null_columns(spark: SparkSession, root: str) -> DataFrame:
    return prof.top_null_columns(prof.null_counts(_stored(spark, root)))


def distinct_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_counts(_stored(spark, root))


KEY_CHECKED = [("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("shop_products", "product_id")]


def key_check(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return prof.union_all([K.single_key_verdict(raw[t], c)
                        .select(F.lit(t).alias("table_name"), F.lit(c).alias("key_column"),
                                "is_unique", "unique_count", "total") for t, c in KEY_CHECKED])


def composite_key_check(spark: SparkSession, root: str) -> DataFrame:
    cols = TABLE_KEYS["shop_order_items"]
    return (K.composite_key_verdict(_raw(spark, root).items, cols)
            .select(F.lit("shop_order_items").alias("table_name"), F.lit(", ".join(cols)).alias("key_columns"),
                    "is_unique", "unique_count", "total"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: type, counts, NULLs, duplicate rows and the key verdict.

    Each table is grouped once by all of its columns (identical rows combine map-side);
    every figure then follows from one aggregation over those groups: rows are summed
    counts, duplicate rows the surplus per group, NULLs the counts of groups with a NULL,
    and the key verdict the distinct key values among the groups.
    """
    parts = []
    for name, df in _declared(spark, root).items():
        keys = TABLE_KEYS[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        zero = F.lit(0).cast("bigint")
        rows = F.coalesce(F.sum("__n"), zero)
        if len(keys) == 1:
            key_distinct = F.count_distinct(F.col(keys[0]))
            key_unique = (key_distinct == rows) & (F.coalesce(F.sum(F.when(F.col(keys[0]).isNull(), F.col("__n"))),
                                                              zero) == 0)
        else:
            key_distinct = F.count_distinct(F.struct(*keys))
            key_unique = key_distinct == rows
        facts = groups.agg(
            rows.alias("row_count"), F.coalesce(F.sum(F.col("__n") - 1), zero).alias("duplicate_rows"),
            key_distinct.alias("key_distinct"), key_unique.alias("key_unique"),
            *[F.coalesce(F.sum(F.when(prof.missing(df, c), F.col("__n"))), zero).alias(f"n{i}")
              for i, c in enumerate(df.columns)])
        columns = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"n{i}").cast("bigint").alias("null_count"))
                            for i, f in enumerate(df.schema.fields)])
        parts.append(facts.select(
            F.lit(name).alias("table_name"), F.inline(columns), F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
            F.lit(", ".join(keys)).alias("key_columns"), "key_distinct", "key_unique")
            .select("table_name", "ordinal", "column_name", "data_type", "row_count", "column_count", "null_count",
                    "duplicate_rows", "key_columns", "key_distinct", "key_unique"))
    return prof.union_all(parts)


def table_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return prof.first_rows(_raw(spark, root).orders, ["ingest_line"], n, "preview_row")


def sample_export(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Write a headed CSV sample of each raw table; return the orders sample read back."""
    tables = _declared(spark, root)
    out = f"{output_root(spark)}/samples"
    paths = publish.export_samples(spark, tables, out, n, {"shop_orders": ["ingest_line"]})
    schema = "sample_row bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in tables["shop_orders"].schema.fields)
    return read_csv(spark, paths["shop_orders"], T.StructType.fromDDL(schema))


# ---------------------------------------------------------------- validation

def orphan_rows(spark, root):
    return validation.orphan_rows(_raw(spark, root))


def duplicate_key_rows(spark, root):
    return validation.duplicate_key_rows(_raw(spark, root))


def duplicate_key_groups(spark, root):
    return validation.duplicate_key_groups(_raw(spark, root))


def amount_violations(spark, root):
    return validation.amount_violations(_raw(spark, root).items)


def null_keys(spark, root):
    return validation.null_keys(_raw(spark, root))


def primary_key_gate(spark, root):
    return validation.primary_key_gate(_raw(spark, root).orders)


def join_cardinality(spark, root):
    raw = _raw(spark, root)
    return validation.join_cardinality(raw.products, raw.orders)


def raw_validation(spark, root):
    return validation.raw_validation(_raw(spark, root))


def quality_findings(spark, root):
    """Publish the records behind every failed raw check as a Parquet table; return it read back."""
    path = f"{output_root(spark)}/quality_findings"
    publish.write_parquet(validation.quality_findings(_raw(spark, root)), path)
    return spark.read.parquet(path)


def timestamp_failures(spark, root):
    return cleaning.timestamp_failures(_raw(spark, root).orders)


def timestamp_review_flags(spark, root):
    return cleaning.timestamp_review_flags(_raw(spark, root).orders)


def status_counts(spark, root):
    return cleaning.status_counts(_raw(spark, root).orders)


def unknown_statuses(spark, root):
    return cleaning.unknown_statuses(_raw(spark, root).orders)


def repeat_customers(spark, root):
    return customers.repeat_customers(_raw(spark, root).customers)


def required_columns_check(spark, root):
    raw = _raw(spark, root)
    return report_frame(spark, enrichment.check_required_columns(raw.items, raw.products))


# ---------------------------------------------------------------- cleaning

def typed_orders(spark, root):
    return cleaning.typed_orders(_raw(spark, root).orders).select(
        "ingest_line", "order_id", "customer_id", "order_status", *cleaning.ORDER_TIME_COLUMNS)


def typed_order_items(spark, root):
    return enrichment.typed_items(_raw(spark, root).items)


def clean_orders_frame(spark, root) -> DataFrame:
    return cleaning.clean_orders(_raw(spark, root).orders)


def clean_orders(spark, root):
    """Clean orders and publish them as the orders_cleaned Parquet table; return it read back."""
    path = f"{output_root(spark)}/orders_cleaned"
    publish.write_parquet(clean_orders_frame(spark, root), path)
    return spark.read.parquet(path)


def cleaning_summary(spark, root):
    return cleaning.cleaning_summary(_raw(spark, root).orders)


def carrier_after_delivery(spark, root):
    return cleaning.carrier_after_delivery(_raw(spark, root).orders)


def delivery_anomalies(spark, root):
    return cleaning.delivery_anomalies(_raw(spark, root).orders)


def repair_delivery_dates(spark, root):
    return cleaning.clean_orders(_raw(spark, root).orders, repair_dates=True)


def undelivered_by_status(spark, root):
    return cleaning.undelivered_by_status(clean_orders_frame(spark, root))


def delivery_days_histogram(spark, root):
    return cleaning.delivery_days_histogram(clean_orders_frame(spark, root))


def lenient_timestamp_parsing(spark, root):
    return cleaning.lenient_orders(_raw(spark, root).orders)


def clean_customers_frame(spark, root) -> DataFrame:
    return customers.clean_customers(_raw(spark, root).customers)


def clean_customers(spark, root):
    path = f"{output_root(spark)}/customers_cleaned"
    publish.write_parquet(clean_customers_frame(spark, root), path)
    return spark.read.parquet(path)


def clean_products_frame(spark, root) -> DataFrame:
    return products.clean_products(_raw(spark, root).products)


def clean_products(spark, root):
    """Clean products and publish products_cleaned, with a key report beside it.

    The report (products_cleaned_key_check: is_unique, unique_count, total) says whether
    product_id is non-NULL and unique in the input.
    """
    raw_products = _raw(spark, root).products
    out = output_root(spark)
    publish.write_parquet(K.single_key_verdict(raw_products, "product_id"), f"{out}/products_cleaned_key_check")
    path = f"{out}/products_cleaned"
    publish.write_parquet(products.clean_products(raw_products), path)
    return spark.read.parquet(path)


def normalize_categories(spark, root):
    return products.normalize_categories(_raw(spark, root).products)


def product_imputation_report(spark, root):
    return products.imputation_report(_raw(spark, root).products)


def translate_categories(spark, root):
    raw = _raw(spark, root)
    return products.translate_categories(clean_products_frame(spark, root), raw.translation)


# ---------------------------------------------------------------- enrichment

def _checked(spark, root) -> raw_src.RawTables:
    """The raw tables, once every column that enrichment needs is known to exist."""
    raw = _raw(spark, root)
    enrichment.check_required_columns(raw.items, raw.products)
    return raw


def _lines(spark, root) -> DataFrame:
    return enrichment.order_lines(_checked(spark, root).items, clean_products_frame(spark, root))


def _sold(spark, root) -> DataFrame:
    return enrichment.sold_products(_checked(spark, root).items, clean_products_frame(spark, root))


def order_revenue(spark, root):
    return enrichment.order_revenue(_raw(spark, root).items)


def gross_order_revenue(spark, root):
    return enrichment.gross_order_revenue(_raw(spark, root).items)


def order_product_metrics(spark, root):
    return enrichment.order_product_metrics(_lines(spark, root))


def size_thresholds(spark, root):
    t = enrichment.size_thresholds(_sold(spark, root), weight="lines")
    return spark.createDataFrame([(t.weight_p99, t.volume_p99)], "weight_p99 double, volume_p99 double")


def size_thresholds_approx(spark, root):
    lines = _lines(spark, root)
    return approx_percentiles(lines, ["product_weight_g", "item_volume_cm3"], enrichment.SIZE_QUANTILE).select(
        F.col("product_weight_g").alias("weight_p99"), F.col("item_volume_cm3").alias("volume_p99"))


def item_abnormal_flags(spark, root):
    return enrichment.item_abnormal_flags(_lines(spark, root))


def _flagged(spark, root) -> DataFrame:
    return enrichment.flag_lines(_lines(spark, root), enrichment.size_thresholds(_sold(spark, root), weight="lines"))


def order_abnormal_flags(spark, root):
    return enrichment.order_abnormal_flags(_flagged(spark, root))


def abnormal_totals(spark, root):
    return enrichment.abnormal_totals(_flagged(spark, root))


def category_abnormal_rates(spark, root):
    return enrichment.category_abnormal_rates(_flagged(spark, root))


def unmatched_products(spark, root):
    raw = _raw(spark, root)
    return enrichment.unmatched_products(raw.items, raw.products)


def category_price_outliers(spark, root):
    return enrichment.category_price_outliers(_lines(spark, root))


def category_revenue_insights(spark, root):
    """Rank categories by revenue and publish the ranking; return it read back, in order."""
    path = f"{output_root(spark)}/category_revenue_insights"
    publish.write_parquet(enrichment.category_revenue_insights(_sold(spark, root)), path)
    return spark.read.parquet(path).orderBy(F.desc("category_revenue"), "product_category_name")


def seller_revenue(spark, root):
    return enrichment.seller_revenue(_raw(spark, root).items)


def enrich(spark, root, clean_products_df: DataFrame | None = None) -> enrichment.Enrichment:
    raw = _checked(spark, root)
    prods = clean_products_df if clean_products_df is not None else clean_products_frame(spark, root)
    return enrichment.enrich_orders(clean_orders_frame(spark, root), raw.items, prods)


def enriched_orders(spark, root):
    """Enrich orders, write orders_enriched and the category insights; return the table read back."""
    result = enrich(spark, root)
    out = output_root(spark)
    publish.write_parquet(result.enriched, f"{out}/orders_enriched")
    publish.write_parquet(result.categories, f"{out}/category_revenue_insights")
    return spark.read.parquet(f"{out}/orders_enriched")


def enriched_orders_frame(spark, root) -> DataFrame:
    return enrich(spark, root).enriched


def enriched_revenue_frame(spark, root) -> DataFrame:
    """Enriched orders with only their revenue fields (see enrichment.revenue_view)."""
    raw = _raw(spark, root)
    return enrichment.revenue_view(clean_orders_frame(spark, root), raw.items, raw.products)


def revenue_checks(spark, root):
    return validation.revenue_checks(enriched_revenue_frame(spark, root))


def revenue_reconciliation(spark, root):
    return validation.revenue_reconciliation(enriched_revenue_frame(spark, root))


def top_customers(spark, root):
    return reports.top_customers(enriched_revenue_frame(spark, root))


def customer_lifetime(spark, root):
    return reports.customer_lifetime(enriched_revenue_frame(spark, root), clean_customers_frame(spark, root))


def customer_scores(spark, root):
    return reports.customer_scores(customer_lifetime(spark, root))


def status_revenue(spark, root):
    return reports.status_revenue(enriched_revenue_frame(spark, root))


def monthly_revenue(spark, root):
    return reports.monthly_revenue(enriched_revenue_frame(spark, root))


def delivery_days_by_state(spark, root):
    return reports.delivery_days_by_state(clean_orders_frame(spark, root), clean_customers_frame(spark, root))


def delivery_days_quantiles_approx(spark, root):
    return reports.delivery_days_quantiles(clean_orders_frame(spark, root), clean_customers_frame(spark, root))


def revenue_without_order(spark, root):
    revenue = order_revenue(spark, root)
    clean = clean_orders_frame(spark, root)
    return orphan_count(revenue, "order_id", clean, "order_id", null_matches_null=False).select(
        F.col("child_rows").alias("revenue_rows"), F.col("orphan_rows").alias("revenue_not_in_orders"))


def orphan_keys(spark, root):
    ids = clean_orders_frame(spark, root).select("customer_id").distinct()
    return orphan_count(ids, "customer_id", clean_customers_frame(spark, root), "customer_id",
                        null_matches_null=False).select(F.col("orphan_rows").alias("missing_customer_ids"))


# ---------------------------------------------------------------- publishing and staging

def _publish_contract(spark, root) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the cleaned tables, enrich them as stored, and write that; returns the four tables
    read back, and the category ranking."""
    raw, path = _checked(spark, root), f"{output_root(spark)}/contract"
    stored = publish.store_tables(spark, {
        "customers_cleaned": clean_customers_frame(spark, root),
        "products_cleaned": clean_products_frame(spark, root),
        "orders_cleaned": clean_orders_frame(spark, root)}, path)
    result = enrichment.enrich_orders(stored["orders_cleaned"], raw.items, stored["products_cleaned"])
    return stored | publish.store_tables(spark, {"orders_enriched": result.enriched}, path), result.categories


def contract_publish(spark, root):
    return publish.row_counts(_publish_contract(spark, root)[0])


def csv_export(spark, root):
    result = enrich(spark, root)
    return publish.export_csv(spark, result.enriched, result.categories, f"{output_root(spark)}/csv")


def staging_load(spark, root, database: str = DEFAULT_DATABASE):
    """Load the four staging tables; per-order revenue comes from the revenue view of
    enriched orders (the staged revenue table holds only revenue fields)."""
    raw, orders = _raw(spark, root), materialize(clean_orders_frame(spark, root), "orders-cleaned")
    return staging.load_staging(spark, clean_customers_frame(spark, root), clean_products_frame(spark, root), orders,
                                enrichment.revenue_view(orders, raw.items, raw.products), database)


def staging_row_counts(spark, root, database: str = DEFAULT_DATABASE):
    staging_load(spark, root, database).collect()
    return staging.staging_row_counts(spark, database)


def staging_check_report(spark, root, database: str = DEFAULT_DATABASE):
    staging_load(spark, root, database).collect()
    return staging.staging_check_report(spark, database)


def revenue_summary(spark, root, database: str = DEFAULT_DATABASE):
    staging_load(spark, root, database).collect()
    return staging.revenue_summary(spark.table(qualified(database, "stg_order_revenue")))


def full_refresh(spark, root, database: str = DEFAULT_DATABASE):
    """One end-to-end run: ingest, validate, clean, enrich, publish, load staging, check.

    Each stage writes its tables with overwrite and the next stage reads them back, so
    lineage is cut between stages and a run restarted after a stop rewrites the same
    tables and returns the same check rows.
    """
    out = output_root(spark)
    ingest = raw_src.raw_ingest(spark, root=root)
    missing = [r.table_name for r in ingest.collect() if r.status != "loaded"]
    if missing:
        raise FileNotFoundError(f"raw tables missing: {', '.join(missing)}")
    publish.write_parquet(validation.raw_validation(_raw(spark, root)), f"{out}/refresh/raw_validation")
    stored, categories = _publish_contract(spark, root)
    publish.write_parquet(categories, f"{out}/category_revenue_insights")
    counts = staging.load_staging(spark, stored["customers_cleaned"], stored["products_cleaned"], stored["orders_cleaned"],
                                  stored["orders_enriched"], database)
    return staging.staging_check_report(spark, database, counts)


def late_delivery_rate(spark, root):
    return reports.late_delivery_rate(clean_orders_frame(spark, root))


def seller_abnormal_rates(spark, root):
    return enrichment.seller_abnormal_rates(_flagged(spark, root))


def purchase_cohorts(spark, root):
    return reports.purchase_cohorts(customer_lifetime(spark, root))


def untranslated_category_revenue(spark, root):
    return products.untranslated_category_revenue(enrichment.category_totals(_sold(spark, root)),
                                                  _raw(spark, root).translation)


def bought_together(spark, root):
    return insights.bought_together(_raw(spark, root).items, clean_products_frame(spark, root))


def order_changes(spark, root):
    return insights.order_changes(_raw(spark, root).orders)


def overdue_orders(spark, root):
    return insights.overdue_orders(enriched_revenue_frame(spark, root))


def sales_breakdown(spark, root):
    return insights.sales_breakdown(_raw(spark, root).items, clean_orders_frame(spark, root), clean_products_frame(spark, root),
                                    clean_customers_frame(spark, root))


def seller_deadlines(spark, root):
    return insights.seller_deadlines(_raw(spark, root).items, clean_orders_frame(spark, root))


def open_orders_by_day(spark, root):
    return insights.open_orders_by_day(clean_orders_frame(spark, root))


def product_revenue_classes(spark, root):
    return insights.product_revenue_classes(_raw(spark, root).items, clean_products_frame(spark, root))


def linked_sample(spark, root):
    return publish.export_linked_sample(spark, _declared(spark, root), f"{output_root(spark)}/linked_sample")


def late_delivery_risk(spark, root):
    return forecasts.late_delivery_risk(clean_orders_frame(spark, root))


def revenue_forecast(spark, root):
    return forecasts.revenue_forecast(_raw(spark, root).items, clean_orders_frame(spark, root), clean_products_frame(spark, root))

"""Incremental maintenance of the cleaned and enriched order tables.

A stored table is split by a hash of order_id into buckets.  Each bucket is a folder that is
written once and never changed, and the newest version of the table lists the folder of every
bucket.  A merge recomputes only the orders that a new batch can affect, writes new folders for
the buckets that hold them, and adds a version last.  A merge that stops before that leaves the
table as it was; one that runs twice changes nothing.

Enriched orders also keep how many lines each product was sold on.  A merge adds the lines of
its batch to these counts, and so gets exact size thresholds without counting old lines again.
Every batch has a name, by which a repeated one is known.  Orders that come out as they are
stored are not written again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import keep_first
from orderlens.operators.keys import key_groups
from orderlens.plans import cleaning, enrichment
from orderlens.schemas import CLEAN_ORDER_COLUMNS, ENRICHED_ORDER_COLUMNS
from orderlens.session import materialize
from orderlens.sources.raw import is_missing_path

# Decides how many buckets a table gets when it is first stored.
ROWS_PER_BUCKET = 500_000
_VERSION = "number long, buckets int, bucket int, batch string, weight_p99 double, volume_p99 double, counts string"


@dataclass(frozen=True)
class _Sizes:
    """The size thresholds of a version, and the folder of the line counts behind them."""
    weight_p99: float | None = None
    volume_p99: float | None = None
    counts: str | None = None


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _version(spark: SparkSession, path: str) -> list:
    """The rows of the newest version: one for each bucket that holds orders, or a single one
    without a bucket for an empty table."""
    versions = spark.read.schema(_VERSION).parquet(f"{path}/versions")
    return versions.where(F.col("number") == versions.agg(F.max("number")).first()[0]).collect()


def _last_number(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.schema(_VERSION).parquet(f"{path}/versions").agg(F.max("number")).first()[0] or 0
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return 0


def _switch(spark: SparkSession, path: str, number: int, buckets: int, batches: dict[int, str],
            sizes: _Sizes) -> None:
    """Make the listed batch of each bucket current, by adding one small file."""
    rows = [(number, buckets, bucket, batch, sizes.weight_p99, sizes.volume_p99, sizes.counts)
            for bucket, batch in (batches or {None: None}).items()]
    spark.createDataFrame(rows, _VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _write(df: DataFrame, path: str, buckets: int) -> dict[int, str]:
    """Write rows as a new batch of bucket folders; returns the batch of each bucket."""
    batch = uuid.uuid4().hex
    folder = f"{path}/data/batch={batch}"
    rows = df.withColumn("bucket", bucket_of("order_id", buckets)).repartition("bucket")
    rows.write.option("compression", "zstd").partitionBy("bucket").parquet(folder)
    # A bucket has one file at most, and the folder it lies in names the bucket, so no row is read again.
    files = df.sparkSession.read.schema("bucket int").parquet(folder).inputFiles()
    return {int(file.split("/")[-2].removeprefix("bucket=")): batch for file in files}


def _store(df: DataFrame, path: str, sizes: _Sizes = _Sizes()) -> None:
    rows = materialize(df, "stored-orders")
    buckets = 1 + rows.count() // ROWS_PER_BUCKET
    _switch(df.sparkSession, path, _last_number(df.sparkSession, path) + 1, buckets, _write(rows, path, buckets), sizes)


def _read(spark: SparkSession, path: str, schema, batches: dict[int, str]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/data/batch={batch}/bucket={bucket}" for bucket, batch in batches.items()]
    return spark.read.schema(schema).parquet(*folders)


def read_stored(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The current rows of a stored table."""
    version = [r for r in _version(spark, path) if r["bucket"] is not None]
    folders = [f"{path}/data/batch={r['batch']}/bucket={r['bucket']}" for r in version]
    return (spark.read.parquet(*folders) if folders else spark.read.parquet(f"{path}/data").limit(0)).select(*columns)


def _merge(spark: SparkSession, path: str, keys: DataFrame, merge, sizes: _Sizes = _Sizes()) -> None:
    """Replace the buckets that hold ``keys`` by ``merge`` of their current rows, then switch."""
    version = _version(spark, path)
    buckets = version[0]["buckets"]
    current = {r["bucket"]: r["batch"] for r in version if r["bucket"] is not None}
    touched = {r[0] for r in keys.select(bucket_of("order_id", buckets)).distinct().collect()}
    if touched:
        replacement = merge(lambda schema: _read(
            spark, path, schema, {b: batch for b, batch in current.items() if b in touched}))
        current = {b: batch for b, batch in current.items() if b not in touched} | _write(replacement, path, buckets)
    _switch(spark, path, version[0]["number"] + 1, buckets, current, sizes)


def store_clean_orders(clean: DataFrame, path: str) -> None:
    """Store cleaned orders under ``path``, in place of earlier contents."""
    _store(clean.select(*CLEAN_ORDER_COLUMNS), path)


def merge_clean_orders(spark: SparkSession, path: str, late_orders: DataFrame) -> None:
    """Merge a later batch of raw orders into the stored cleaned orders.

    Per order_id the stored row is kept, inserted or replaced so that it is always the
    surviving row with the smallest ingest_line across everything merged so far.
    """
    late = cleaning.clean_orders(late_orders).select(*CLEAN_ORDER_COLUMNS)
    _merge(spark, path, late, lambda stored: keep_first(stored(late.schema).unionByName(late), ["order_id"], ["ingest_line"]))


def late_key_violations(spark: SparkSession, path: str, late_orders: DataFrame) -> DataFrame:
    """(``order_id``, ``row_count``, ``violation``) for each order id of a batch that would break a
    primary key over the table stored under ``path`` and the batch together.

    ``violation`` is 'null', 'stored' for an id that the table holds already, or 'repeated' for
    one that only the batch repeats.  Of the table, only the ids in buckets that the batch
    touches are read, so the check costs as much as the batch and not as the table.
    """
    version = _version(spark, path)
    batch = materialize(key_groups(late_orders, ["order_id"]), "late-keys")
    bucket = bucket_of("order_id", version[0]["buckets"])
    touched = {r[0] for r in batch.where("order_id is not null").select(bucket).distinct().collect()}
    held = _read(spark, path, "order_id string", {r["bucket"]: r["batch"] for r in version if r["bucket"] in touched})
    is_held = F.col("held").isNotNull()
    violation = (F.when(F.col("order_id").isNull(), "null").when(is_held, "stored").when(F.col("row_count") > 1, "repeated"))
    return (batch.join(held.select("order_id", F.lit(True).alias("held")).distinct(), "order_id", "left")
            .select("order_id", "row_count", violation.alias("violation")).where("violation is not null"))


def _store_counts(path: str, sold: DataFrame, names: DataFrame) -> str:
    """Write ``lines`` per product_id and the names of the batches they come from to a new folder."""
    counts = uuid.uuid4().hex
    sold.groupBy("product_id").agg(F.sum("lines").alias("lines")).write.parquet(f"{path}/counts/{counts}/lines")
    names.write.parquet(f"{path}/counts/{counts}/names")
    return counts


def _add_counts(spark: SparkSession, path: str, counts: str, name: str, late_items: DataFrame) -> str:
    """The folder of the counts with the lines of a batch in them; the same one if they are there already."""
    names = spark.read.schema("name string").parquet(f"{path}/counts/{counts}/names")
    if not names.where(F.col("name") == name).isEmpty():
        return counts
    late = late_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return _store_counts(path, _line_counts(spark, path, counts).unionByName(late),
                         names.union(spark.createDataFrame([(name,)], "name string")).coalesce(1))


def _line_counts(spark: SparkSession, path: str, counts: str) -> DataFrame:
    return spark.read.schema("product_id string, lines long").parquet(f"{path}/counts/{counts}/lines")


def store_enriched(spark: SparkSession, result: enrichment.Enrichment, path: str) -> None:
    """Store enriched orders together with the size thresholds they used and the line counts behind these."""
    counts = _store_counts(path, result.sold.select("product_id", "lines"), spark.createDataFrame([], "name string"))
    _store(result.enriched.select(*ENRICHED_ORDER_COLUMNS), path,
           _Sizes(result.thresholds.weight_p99, result.thresholds.volume_p99, counts))


def _between_thresholds(col: str, old: float | None, new: float | None):
    """Values whose 'above the threshold' verdict differs between the two thresholds."""
    if old == new:
        return F.lit(False)
    if old is None or new is None:
        return F.col(col).isNotNull()
    lo, hi = min(old, new), max(old, new)
    return (F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi))


def _fingerprint(columns: list[str]):
    """A hash of a row; hashes pass over NULLs, so their places are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def update_enriched(spark: SparkSession, path: str, orders: DataFrame, items: DataFrame, products: DataFrame,
                    late_orders: DataFrame, late_items: DataFrame, name: str) -> None:
    """Bring stored enriched orders up to date after the batch ``name`` of late orders and lines arrived.

    ``orders`` and ``items`` are all raw rows so far (early and late); ``late_items`` are lines
    that no batch of another name held.  The thresholds come from the stored line counts and the
    late lines.  The orders to recompute are those touched by the late batch, and those with a
    product whose outlier verdict differs between the stored and the new thresholds.  Of these, only
    the ones that differ from their stored row are merged: a repeated batch is computed again, but
    finds nothing to write.
    """
    old = _version(spark, path)[0]
    counts = _add_counts(spark, path, old["counts"], name, late_items)
    attributes = enrichment.product_attributes(products)
    t = enrichment.size_thresholds(_line_counts(spark, path, counts).join(attributes, "product_id", "left"), weight="lines")
    flips = attributes.where(_between_thresholds("product_weight_g", old["weight_p99"], t.weight_p99)
                             | _between_thresholds("item_volume_cm3", old["volume_p99"], t.volume_p99))
    touched = late_orders.select("order_id").unionByName(late_items.select("order_id"))
    if not flips.isEmpty():
        # Stored, they are known to be few, so that Spark sends them to the lines instead of shuffling all lines.
        flips = materialize(flips.select("product_id"), "flipped-products")
        touched = touched.unionByName(items.join(flips, "product_id", "left_semi").select("order_id"))
    affected = materialize(touched.where(F.col("order_id").isNotNull()).distinct(), "affected-orders")
    clean = cleaning.clean_orders(orders.join(affected, "order_id", "left_semi"))
    lines = enrichment.order_lines(items.join(affected, "order_id", "left_semi"), products)
    recomputed = enrichment.assemble(clean, enrichment.order_metrics(enrichment.flag_lines(lines, t))).select(*ENRICHED_ORDER_COLUMNS)
    fingerprint = _fingerprint(ENRICHED_ORDER_COLUMNS)
    held = read_stored(spark, path, ENRICHED_ORDER_COLUMNS).select("order_id", fingerprint.alias("held"))
    changed = materialize(recomputed.join(held, "order_id", "left").where(~fingerprint.eqNullSafe(F.col("held")))
                          .select(*ENRICHED_ORDER_COLUMNS, F.col("held").isNotNull().alias("is_held")), "changed-orders")

    def merge(stored):
        # Most changed orders are new and replace no stored row. Where the others are few, the stored rows are not shuffled to find them.
        replaced = materialize(changed.where("is_held").select("order_id"), "replaced-orders")
        new = changed.select(*ENRICHED_ORDER_COLUMNS)
        return stored(new.schema).join(replaced, "order_id", "left_anti").select(*ENRICHED_ORDER_COLUMNS).unionByName(new)

    _merge(spark, path, changed, merge, _Sizes(t.weight_p99, t.volume_p99, counts))

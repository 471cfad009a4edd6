"""Running per-order revenue over a stream of order lines.

Totals per order_id are kept in Spark's state store by a streaming aggregation in
update mode.  Each micro-batch writes the orders whose totals changed into its own
batch folder (replacing that folder if the batch is replayed after a failure), and the
current table is the latest row per order.  Sums stay exact (decimal cents).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import mean_of, money, money_sum
from orderlens.operators.dedup import keep_last
from orderlens.schemas import RAW_SCHEMAS
from orderlens.sources.raw import is_missing_path

REVENUE_COLUMNS = ["order_id", "order_revenue", "total_freight", "items_count", "average_item_price"]


def running_revenue(lines: DataFrame) -> DataFrame:
    """Streaming aggregation of order lines into per-order revenue totals."""
    priced = (lines.filter(F.col("order_id").isNotNull())
              .withColumns({"price": money("price"), "freight_value": money("freight_value")}))
    return priced.groupBy("order_id").agg(
        money_sum("price").alias("order_revenue"),
        money_sum("freight_value").alias("total_freight"),
        F.count("order_item_id").alias("items_count"),
        mean_of(F.sum("price"), F.count("price")).alias("average_item_price"))


def _writer(output: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))
    return write_batch


def start_order_revenue(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the running revenue stream over order-line Parquet files under ``source``."""
    lines = (spark.readStream.schema(RAW_SCHEMAS["shop_order_items"])
             .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = (running_revenue(lines).writeStream.outputMode("update").foreachBatch(_writer(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _snapshots(output: str) -> str:
    return f"{output.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> int | None:
    """Batch id covered by the newest snapshot, from its one-row manifest (None if none)."""
    try:
        row = spark.read.parquet(f"{_snapshots(output)}/manifest").first()
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None
    return None if row is None else int(row["upto"])


def _current(spark: SparkSession, output: str, cap: int | None = None) -> DataFrame:
    """Latest row per order from the newest snapshot plus later batch folders (up to ``cap``)."""
    upto = _latest_snapshot(spark, output)
    changes = spark.read.parquet(output)
    if cap is not None:
        changes = changes.filter(F.col("batch_id") <= F.lit(cap))
    if upto is None:
        return keep_last(changes, ["order_id"], ["batch_id"]).select(*REVENUE_COLUMNS)
    base = (spark.read.parquet(f"{_snapshots(output)}/upto={upto}")
            .withColumn("batch_id", F.lit(upto).cast(changes.schema["batch_id"].dataType)))
    recent = changes.filter(F.col("batch_id") > F.lit(upto))
    merged = base.select(*REVENUE_COLUMNS, "batch_id").unionByName(recent.select(*REVENUE_COLUMNS, "batch_id"))
    return keep_last(merged, ["order_id"], ["batch_id"]).select(*REVENUE_COLUMNS)


def read_order_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The current per-order totals: the latest written row of each order.

    Reads the newest snapshot (if any) plus only the batch folders written after it;
    the batch filter prunes older folders, so the read does not grow with the stream's age.
    """
    return _current(spark, output)


def compact_order_revenue(spark: SparkSession, output: str) -> int | None:
    """Fold the change log into a snapshot of the current totals; return the batch id covered.

    The snapshot is written to its own folder first and the manifest that points to it is
    replaced last, so a reader sees either the old or the new snapshot, never a partial
    one.  The stream can keep running: batches after the covered id are read on top.
    """
    upto = spark.read.parquet(output).agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, output):
        return upto
    _current(spark, output, cap=upto).write.mode("overwrite").parquet(f"{_snapshots(output)}/upto={upto}")
    spark.createDataFrame([(int(upto),)], "upto long").write.mode("overwrite").parquet(
        f"{_snapshots(output)}/manifest")
    return int(upto)

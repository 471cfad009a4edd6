"""Continuous order cleaning: each arriving raw order row is parsed, dropped or kept and
given delivery days exactly as in batch cleaning; per order_id only the first surviving
row is ever emitted.

The first row of every order and the time of its batch live in Spark's state store.  A batch
emits the orders that it is the first to bring.  Its rows go to a folder named for the batch,
which a repeated batch replaces, so a stopped and restarted query neither loses nor repeats
rows.  Rows are expected in ingest order; within one batch the row with the smallest
ingest_line wins, so batch sizes do not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.cleaning import surviving_orders
from orderlens.schemas import CLEAN_ORDER_COLUMNS, RAW_SCHEMAS


def clean_orders_stream(stream: DataFrame) -> DataFrame:
    """Streaming cleaned orders from a stream of raw order rows (update mode)."""
    # Within a batch the current time is one fixed value, the same again if the batch is repeated.
    return new_orders(surviving_orders(stream).withColumn("arrived", F.current_timestamp()), F.current_timestamp())


def new_orders(rows: DataFrame, now: Column) -> DataFrame:
    """The first row of every order all of whose rows have ``arrived`` at ``now``.

    An order seen before has a row of another time, be that time earlier or, after the clock
    was set back, later.
    """
    rest = [c for c in CLEAN_ORDER_COLUMNS if c not in ("order_id", "ingest_line")]
    first = rows.groupBy("order_id").agg(F.min(F.struct("ingest_line", *rest)).alias("first"),
                                         F.min("arrived").alias("since"), F.max("arrived").alias("until"))
    return first.where((F.col("since") == now) & (F.col("until") == now)).select("order_id", "first.*").select(*CLEAN_ORDER_COLUMNS)


def read_raw_order_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Raw order rows as a stream of Parquet files under ``source``, oldest files first."""
    return (spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def start_clean_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the cleaning stream, adding to Parquet under ``output``."""
    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={number}")

    writer = (clean_orders_stream(read_raw_order_stream(spark, source, files_per_batch))
              .writeStream.foreachBatch(store).outputMode("update").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_orders(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned orders emitted so far."""
    return spark.read.parquet(output).select(*CLEAN_ORDER_COLUMNS)

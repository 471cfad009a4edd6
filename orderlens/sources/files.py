"""File sinks and their read-back: Parquet tables and headed CSV.

Writers always replace earlier output (``mode('overwrite')``), so a rerun after a stop
leaves the same files.  CSV follows RFC 4180: fields with a comma, quote or line break
are quoted and quotes doubled; NULL is an empty unquoted field and empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIME_LAYOUT,
    "timestampFormat": TIME_LAYOUT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field is NULL and a quoted empty field is empty text.  The
# parser reports unquoted empties as the null token, so a token that never occurs in
# data keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0000"}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under the folder ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` back under ``schema`` (bound by header name)."""
    return (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
            .schema(schema).csv(path))

"""Reading the raw shop tables under their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import RAW_SCHEMAS, RAW_TABLES
from orderlens.sources.files import CSV_READ_OPTIONS


def table_location(root: str, name: str) -> str:
    """Location of a raw table under a dataset root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet or, where ``path`` ends in ``.csv``, a headed CSV table.

    With a ``schema``, its columns that are stored under exactly their name (case matters)
    are cast to their declared types.  A declared column that is not stored stays absent,
    so that column checks see what is missing.
    """
    if path.endswith(".csv"):
        return read_raw_csv(spark, path, schema, null_tokens=[])
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    return stored.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields if f.name in stored.columns])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw shop table from a dataset root: ``<name>.parquet``, else ``<name>.csv``."""
    path = table_location(root, name)
    try:
        return read_table(spark, path, RAW_SCHEMAS[name])
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    return read_table(spark, path.removesuffix(".parquet") + ".csv", RAW_SCHEMAS[name])


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table as it is, for profiling: with the schema stored in its Parquet files, or,
    since CSV holds text alone, with the declared types."""
    try:
        return spark.read.parquet(table_location(root, name))
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    return read_raw(spark, root, name)


class RawTables:
    """Lazy access to the raw shop tables of one dataset root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["shop_order_items"]

    @property
    def products(self) -> DataFrame:
        return self["shop_products"]

    @property
    def translation(self) -> DataFrame:
        return self["category_translation"]


def is_missing_path(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond == "PATH_NOT_FOUND"


def raw_ingest(spark: SparkSession, locations: dict[str, str] | None = None,
               root: str | None = None) -> DataFrame:
    """Load each listed table under its declared schema and report status and row count.

    ``locations`` maps a table name to its path; by default the five raw tables under
    ``root``, as Parquet or CSV.  A missing location is recorded as 'missing' (row_count NULL)
    and the other tables still load.  Counting is one Spark job per table.
    """
    if locations is None and root is None:
        raise ValueError("give either locations or root")
    rows = []
    for name in locations or RAW_TABLES:
        try:
            table = read_table(spark, locations[name], RAW_SCHEMAS.get(name)) if locations else read_raw(spark, root, name)
            rows.append((name, "loaded", table.count()))
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            rows.append((name, "missing", None))
    schema = "table_name string, status string, row_count bigint"
    return spark.createDataFrame(rows, schema).withColumn("row_count", F.col("row_count").cast("bigint"))


# Text tokens a spreadsheet-style export uses for "no value"; read as NULL.
DEFAULT_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"]


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType,
                 null_tokens: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export under a declared schema, binding columns by header name.

    Every field is read as text first (so nothing is lost to positional binding or
    inference), missing-value tokens become NULL, then each declared column is cast with
    ``try_cast`` (a bad value becomes NULL instead of failing) and NaN becomes NULL.
    A UTF-8 byte-order mark before the header is ignored.  Declared columns absent from
    the file stay absent; extra columns are dropped.  With no tokens only an unquoted empty
    field is NULL.  ``multi_line`` allows line breaks inside quoted fields; a file is then
    read by one task, so large exports that need it should come in several files.
    """
    tokens = DEFAULT_NULL_TOKENS if null_tokens is None else null_tokens
    text = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("inferSchema", "false").option("encoding", "UTF-8").csv(path))
    renamed = text.toDF(*[c.lstrip("\ufeff") for c in text.columns])
    cols = []
    for field in schema.fields:
        if field.name in renamed.columns:
            raw = F.col(f"`{field.name}`")
            typed = (F.when(~raw.isin(tokens), raw) if tokens else raw).try_cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                typed = F.when(~F.isnan(typed), typed)
            cols.append(typed.alias(field.name))
    return renamed.select(*cols)

"""Scans of the two order feeds with declared schemas.

The primary feed (order lines) must exist; the supplementary feed (order
records) is optional and a missing source reads as an empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources import schemas

PRIMARY_COLUMNS = ("line_id", "store_id", "sku_id", "sku_name", "unit", "order_date", "qty")
SUPPLEMENT_COLUMNS = (
    "record_id", "store_id", "sku_id", "sku_name", "unit", "order_date", "qty",
    "recorded_by", "note", "recorded_at",
)


#: Quotes inside a quoted field are doubled; such fields may hold commas and line breaks. All white space counts.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _typed(text: Column, kind: T.DataType) -> Column:
    """The text as this type; empty text is null, and text that is no such value is an error."""
    text = F.when(text != "", text)
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    message = F.concat(F.lit(f"not a {kind.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(kind)).otherwise(value)


def _scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Without a schema of its own, each file's header is compared with the first one's.
    rows = spark.read.options(**CSV_FORMAT, enforceSchema=False).csv(path)
    first, *_ = schema.fieldNames()

    def column(field: T.StructField) -> Column:
        if field.name in rows.columns or field.name in schemas.ORDER_KEY_COLUMNS:
            return _typed(F.col(field.name), field.dataType).alias(field.name)
        return (F.monotonically_increasing_id() if field.name == first else F.lit(None).cast(field.dataType)).alias(field.name)

    return rows.select(*map(column, schema.fields))


def scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema.

    CSV columns are found by the names in the header, in any order. The order's
    own columns must be there. Empty fields are null, other text stays as it is,
    and text that is no date or number is an error. Rows without ids get some
    that rise in line order within a file; other columns that a file lacks are
    null. One task reads a CSV file, since its fields may hold line breaks: a
    large export should come in many files.
    """
    if fmt == "csv":
        return _scan_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All columns of the primary feed, typed by the declared schema."""
    return scan(spark, path, schemas.ORDER_LINES, fmt)


def read_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Primary feed as delivered: every row, selected and typed by name, no load time."""
    return read_order_lines(spark, path, fmt).select(*PRIMARY_COLUMNS)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "PATH_NOT_FOUND" in str(err))


def read_order_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Supplementary feed with all columns; an absent source gives an empty typed table.

    Only a missing path is tolerated; any other read error propagates.
    """
    try:
        return scan(spark, path, schemas.ORDER_RECORDS, fmt)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], schemas.ORDER_RECORDS)


def read_optional_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Supplementary feed typed by name, extras kept; empty when the source is absent."""
    return read_order_records(spark, path, fmt).select(*SUPPLEMENT_COLUMNS)

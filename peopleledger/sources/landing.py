"""Landing files: CSV and JSON extracts written and read back with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options used both ways so that a round trip is exact: a header, empty
# fields as NULL, padding kept, RFC 4180 quote doubling, multi-line values,
# microsecond timestamps. An empty string comes back as NULL.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header and an explicit schema; an empty field is NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


# Microsecond timestamps both ways (the JSON default keeps milliseconds only).
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row (arrays kept as JSON arrays)."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    return (spark.read.schema(schema).options(**JSON_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").json(path))


# Starts each document in a file of several (RFC 7464); inside a document JSON escapes it.
DOCUMENT_START = "\x1e"


def write_json_arrays(df: DataFrame, group_col: str, order_col: str, path: str) -> None:
    """Write the rows of each ``group_col`` value as a JSON document of its own: one array, one element per line.

    A file is a sequence of such documents (RFC 7464), so the number of files
    depends on the amount of data, not on the number of groups. The first line
    of an array opens it and its last line closes it, so an array of any length
    is written as a stream.
    """
    order = Window.partitionBy(group_col).orderBy(order_col)
    rows = df.select(
        F.col(group_col).alias("document"), F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("item"),
        F.row_number().over(order).alias("number"), F.lead(F.lit(1)).over(order).isNull().alias("last"))
    line = F.concat(F.when(F.col("number") == 1, f"{DOCUMENT_START}[").otherwise(""), "item", F.when(F.col("last"), "]").otherwise(","))
    rows.sortWithinPartitions("document", "number").select(line.alias("value")).write.mode("overwrite").text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read documents that each hold one array, however they are laid out; each element is a row.

    A file may hold one plain document or a sequence as ``write_json_arrays`` makes it.
    """
    reader = spark.read.schema(schema).options(**JSON_OPTIONS).option("lineSep", DOCUMENT_START).option("mode", "FAILFAST")
    return reader.json(path).select(schema.names)

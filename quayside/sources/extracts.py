"""Reading raw extracts, in batch and as a stream.

An extract is a Parquet file or a folder of Parquet files. Batch reads check the stored
schema against the declaration (names, order and types; nullability is ignored because no
column is enforced) and refuse a mismatch, so a wrong delivery never reaches the warehouse.
"""

from __future__ import annotations

import posixpath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.schemas import EXTRACT_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract does not have the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Return df unchanged if its columns and types equal the declaration, else raise."""
    found, wanted = _shape(df.schema), _shape(declared)
    if found != wanted:
        raise SchemaMismatch(f"{what}: expected columns {wanted}, found {found}")
    return df


def read_extract(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read one extract and check every file of it against its declared schema.

    Spark takes the schema of a folder from one file and fills columns that others lack with
    NULL. So two jobs look at the footers of all files, however many there are: one merges their
    schemas, which shows columns that are too many or of another type, and one finds files
    without a declared column. Rows are then read by column name, and filters and column pruning
    still reach the Parquet scan.
    """
    what = what or path
    if not is_folder(spark, path):
        return check_schema(spark.read.parquet(path), schema, what)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" not in str(e):  # raised by the driver or inside a failed task
            raise
        raise SchemaMismatch(f"{what}: its files differ in the type of a column") from e
    check_schema(merged, schema, what)
    file = _file_without_a_column(spark, path, schema)
    if file:
        raise SchemaMismatch(f"{file}: expected columns {_shape(schema)}, but one is missing")
    return spark.read.schema(schema).parquet(path)


# Values that no extract holds. They stand in for columns that a file does not have.
MISSING = {
    "string": "'\U0010ffff'",
    "date": "DATE '0001-01-02'",
    "timestamp": "TIMESTAMP '0001-01-02 00:00:00'",
    "double": "-1.7976931348623157E308D",
    "bigint": "-9223372036854775807L",
}


def _file_without_a_column(spark: SparkSession, path: str, schema: T.StructType) -> str | None:
    """A Parquet file under path that lacks a column of schema, or None.

    Read with column defaults, only such a file has the default in its rows. The filter for
    these values reaches the scan, which skips the row groups of all other files by the
    statistics in their footers.
    """
    columns = []
    for f in schema.fields:
        default = MISSING[f.dataType.simpleString()]
        columns.append(T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default}))
    absent = " OR ".join(f"`{f.name}` = {MISSING[f.dataType.simpleString()]}" for f in schema.fields)
    rows = spark.read.schema(T.StructType(columns)).parquet(path).where(absent)
    found = rows.agg(F.min("_metadata.file_path")).first()
    return found[0]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def extract_path(folder: str, name: str) -> str:
    """Location of the extract `name` inside a delivery folder."""
    return posixpath.join(folder, f"{name}.parquet")


def read_named_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw_customers, raw_orders or order_deliveries from a delivery folder."""
    return read_extract(spark, extract_path(folder, name), EXTRACT_SCHEMAS[name], name)


def stream_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an extract as a stream: every file that lands in the folder is processed once.

    `path` is either a folder that receives files or a single file. A single file cannot be
    watched itself, so its folder is, with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)

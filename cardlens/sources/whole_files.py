"""Read a directory of text files as a DataFrame with one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    url_decode,
)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under `path` as `file_path`, `delivered_at` (UTC modification time) and `content`.

    Spark skips names that start with `.` or `_`.
    """
    non_empty_df = _select_file_columns(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    )
    return non_empty_df.union(list_empty_files(spark, path))


def stream_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files under `path` with the same schema as `read_whole_files`. Empty files are not included."""
    return _select_file_columns(
        spark.readStream.text(path, wholetext=True, recursiveFileLookup=True)
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but emits no rows for. `delivered_at` is null; no content is read."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    non_empty_df = files_df.filter(col("length") > 0).select(
        _decode_file_path("_metadata.file_path")
    )
    defaults = {"delivered_at": lit(None).cast("timestamp_ntz"), "content": lit("")}
    all_paths_df = _list_input_files(files_df).select(_decode_file_path("value"))
    return all_paths_df.join(non_empty_df, "file_path", "left_anti").withColumns(
        defaults
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of a scan as a distributed DataFrame, without copying them out of the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).repartition("value")


def _select_file_columns(df: DataFrame) -> DataFrame:
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return df.select(
        _decode_file_path("_metadata.file_path"),
        timestamp_add(
            "MICROSECOND", mtime_micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("delivered_at"),
        col("value").alias("content"),
    )


def _decode_file_path(uri_col: str) -> Column:
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    return regexp_replace(decoded, "^([a-z0-9]+):///", "$1:/").alias("file_path")

"""Readers for the landed survey release.

A release is held as line tables: one row per text line of a delivered file, with the
file path, the file's landing time and the 1-based line number. `landed_files` lists
every delivered file, empty ones included. Paths are passed to Spark unchanged, so any
URI Spark can read works; only the columns a query uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dataset names of landed_files and the line table holding each one.
LINE_TABLES = {
    "object_wide": "object_wide_lines",
    "object": "object_lines",
    "forced_source": "forced_source_lines",
    "source_table": "source_table_lines",
}

LINE_SCHEMA = "path string, modified_at timestamp, line_no int, line string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """The line table of one dataset: path, modified_at, line_no, line."""
    return read_table(spark, tables_dir, LINE_TABLES[dataset])


def read_landed_files(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Delivered files (path, dataset, modified_at), optionally of one dataset."""
    files = read_table(spark, tables_dir, "landed_files")
    if dataset is not None:
        files = files.where(F.col("dataset") == F.lit(dataset))
    return files


def plain_path(uri: F.Column) -> F.Column:
    """A file URI as Spark reports it, decoded to the path as named (spaces, '+', '%' kept)."""
    single = F.regexp_replace(uri, "^file:///", "file:/")
    return F.url_decode(F.regexp_replace(single, r"\+", "%2B"))


def read_text_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Raw delimited text files as line rows (path, modified_at, line_no, line).

    Splittable line reading: a large file is read by many tasks, so memory does not
    depend on file size. Line numbers are not known to a split reader and are NULL;
    blank lines are kept. Paths are decoded to the names the files carry.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(
        plain_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def list_text_files(spark: SparkSession, path: str, dataset: str, recursive: bool = False) -> DataFrame:
    """Every file of a raw text folder (path, dataset, modified_at), empty files included.

    Empty files produce no lines, so they are taken from the file listing Spark makes
    for the scan (one name per file, as Spark's own file index holds); landing times
    come from the lines of non-empty files and are NULL for empty ones.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    names = reader.text(path).inputFiles()
    listed = spark.createDataFrame([(n,) for n in names], "uri string").select(plain_path(F.col("uri")).alias("path"))
    times = read_text_lines(spark, path, recursive).groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return listed.join(times, "path", "left").select("path", F.lit(dataset).alias("dataset"), "modified_at")

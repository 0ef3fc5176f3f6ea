"""Text and table sinks.

Text output is one unquoted line per row in a directory of part files, without a header,
and the directory must not exist yet: a job never appends to or replaces earlier output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Refuse an output folder that is there already as Spark's writers do, but before a job does any work for it."""
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            raise AnalysisException(f"output folder exists already: {name}")


def write_lines(df: DataFrame, column: str | Column, path: str) -> None:
    """Write one text line per row; refuses an existing directory."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_set_aside(rejected: DataFrame, path: str) -> None:
    """Keep rejected lines (path, line_no, line, reason when known) as a table for tracing."""
    cols = [c for c in ("path", "line_no", "line", "reason") if c in rejected.columns]
    write_table(rejected.select(*cols), path)

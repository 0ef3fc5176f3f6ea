"""Per-file work on landed folders: sums of a field per file, file contents and line
statistics, repeated lines and re-delivered files.

Everything is computed from splittable line rows grouped by file path, so memory never
depends on file size; files without lines come from the landed-file list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.fields import as_long, field, split_line
from starloom.operators.validity import source_table_lines
from starloom.plans.sql_rules import SOURCE_TABLE_CTE
from starloom.plans.sql_rules import as_int as as_int_sql
from starloom.session import Scratch
from starloom.sinks.text import refuse_existing, write_lines, write_set_aside
from starloom.sources.tables import LINE_TABLES, read_landed_files, read_lines, read_table

EXACT = "decimal(38,0)"
REPORT_TEXT = ": sum of values 2d field = "


def _zero_exact():
    return F.lit(0).cast(EXACT)


def file_totals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """path, total (exact, never wrapping) and the report line, one row per listed file."""
    return reported(source_table_lines(lines).groupBy("path").agg(F.sum(F.col("adu").cast(EXACT)).alias("total")), files)


def reported(sums: DataFrame, files: DataFrame) -> DataFrame:
    """Every listed file with its total, 0 where `sums` has none, and its report line."""
    total = F.coalesce(F.col("total"), _zero_exact()).cast(EXACT)
    return (
        files.select("path")
        .join(sums, "path", "left")
        .select("path", total.alias("total"))
        .withColumn("report", F.concat(F.col("path"), F.lit(REPORT_TEXT), F.col("total").cast("string")))
    )


def folder_total(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row: exact total of all accepted values, accepted and rejected line counts, files.

    Lines and the file list are tagged and aggregated together, in one pass and one row."""
    parsed = source_table_lines(lines).select(
        F.col("adu"), F.col("valid"), F.col("blank"), F.lit(False).alias("is_file")
    )
    listed = files.select(
        F.lit(None).cast("bigint").alias("adu"), F.lit(False).alias("valid"), F.lit(True).alias("blank"), F.lit(True).alias("is_file")
    )
    return parsed.unionByName(listed).agg(
        F.coalesce(F.sum(F.col("adu").cast(EXACT)), _zero_exact()).cast(EXACT).alias("total"),
        F.count_if(F.col("valid")).alias("n_summed"),
        F.count_if(~F.col("valid") & ~F.col("blank")).alias("n_rejected"),
        F.count_if(F.col("is_file")).alias("n_files"),
    )


def visit_totals(lines: DataFrame) -> DataFrame:
    """Exact sum of field 2 per field-3 CCD visit over lines with at least 3 integer-valid fields."""
    parts = split_line("line", ",", 4)
    parsed = lines.select(parts.alias("p")).select(
        F.size("p").alias("n"), as_long(field(F.col("p"), 2)).alias("adu"), as_long(field(F.col("p"), 3)).alias("ccd_visit_id")
    )
    return (
        parsed.where((F.col("n") >= 3) & F.col("adu").isNotNull() & F.col("ccd_visit_id").isNotNull())
        .groupBy("ccd_visit_id")
        .agg(F.sum(F.col("adu").cast(EXACT)).cast(EXACT).alias("total"), F.count(F.lit(1)).alias("n_lines"))
    )


def file_contents(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file rebuilt as one text value: lines in line_no order, each followed by a line feed.

    This is the whole-file view and so holds one file per row by definition; sizes come
    from a separate aggregate, never from the assembled string.
    """
    per_file = lines.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line") + 1).alias("n_chars"),
    )
    content = F.array_join(F.transform("_lines", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    return files.select("path").join(per_file, "path", "left").select(
        "path",
        F.coalesce(content, F.lit("")).alias("content"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_chars"), F.lit(0)).cast("bigint").alias("n_chars"),
    )


def tagged_lines(spark: SparkSession, tables_dir: str, columns=("path", "line")) -> DataFrame:
    """The four line tables as one DataFrame with a `dataset` column."""
    parts = [
        read_lines(spark, tables_dir, ds).select(F.lit(ds).alias("dataset"), *columns) for ds in LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def per_file_line_stats(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, distinct line texts and characters (with line breaks)."""
    stats = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == F.lit("")).alias("n_blank"),
        F.count_distinct("line").alias("n_distinct"),
        F.sum(F.length("line") + 1).alias("n_chars"),
    )
    cols = ["n_lines", "n_blank", "n_distinct", "n_chars"]
    return files.select("path", "dataset").join(stats, "path", "left").select(
        "path", "dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def dataset_line_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset: all lines, blank lines, landed files and landed files without any line."""
    per_path = lines.groupBy("dataset", "path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line") == F.lit("")).alias("n_blank")
    )
    listed = files.select("dataset", "path", F.lit(True).alias("listed"))
    both = per_path.join(listed, ["dataset", "path"], "full")
    return both.groupBy("dataset").agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_blank"), F.lit(0)).cast("bigint").alias("n_blank"),
        F.count_if(F.col("listed").isNotNull()).alias("n_files"),
        F.count_if(F.col("listed").isNotNull() & F.col("n_lines").isNull()).alias("n_empty_files"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts occurring at least twice within a dataset, with occurrences and files."""
    return (
        lines.where(F.col("line") != F.lit(""))
        .groupBy("dataset", "line")
        .agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("path").alias("n_files"))
        .where(F.col("n_occurrences") >= 2)
    )


def copies_of_earlier_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier-landed file of the same dataset.

    A file's content is compared through an order-sensitive fingerprint built by
    aggregation (line count, characters and two independent sums of per-line hashes of
    (line_no, line)), so no file is ever assembled in memory. Among copies the original
    is the earliest landed, then the smallest path.
    """
    per_file = lines.groupBy("dataset", "path").agg(
        F.min("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line")).alias("n_chars"),
        F.sum(F.xxhash64("line_no", "line").cast(EXACT)).alias("h1"),
        F.sum(F.hash("line", "line_no").cast(EXACT)).alias("h2"),
    )
    fingerprint = ["dataset", "n_lines", "n_chars", "h1", "h2"]
    originals = per_file.groupBy(*fingerprint).agg(
        F.min(F.struct("modified_at", "path"))["path"].alias("original_path"), F.count(F.lit(1)).alias("n_copies")
    ).where(F.col("n_copies") > 1)
    return (
        per_file.join(originals, fingerprint)
        .where(F.col("path") != F.col("original_path"))
        .select("path", "dataset", "original_path", F.col("n_lines").cast("bigint"))
    )


@dataclass
class FileSumsReport:
    n_files: int


def run_file_sums(lines: DataFrame, files: DataFrame, report_out: str, rejected_out: str) -> FileSumsReport:
    """Write one report line per file (empty files included) as text, set rejected lines aside
    and return the number of files.

    One scan gives both outputs: lines are grouped by file, and rejected lines each by themselves,
    so that sums merge before the one shuffle and no file is ever held in memory."""
    refuse_existing(lines.sparkSession, report_out, rejected_out)
    judged = source_table_lines(lines)
    set_aside = F.col("reason").isNotNull()
    traced = [c for c in ("line_no", "line", "reason") if c in judged.columns]
    own = F.when(set_aside, F.monotonically_increasing_id()).alias("own")
    tagged = judged.select("path", own, *[F.when(set_aside, F.col(c)).alias(c) for c in traced], F.col("adu").cast(EXACT).alias("adu"))
    scratch = Scratch(lines.sparkSession, "file-sums")
    staged = scratch.write(tagged.groupBy("path", "own", *traced).agg(F.sum("adu").alias("total")))
    write_lines(reported(staged.where("own is null").select("path", "total"), files), "report", report_out)
    write_set_aside(staged.where("own is not null"), rejected_out)
    scratch.drop_all_but(0)
    return FileSumsReport(n_files=files.count())


# Queries over a release folder.


def file_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_totals(read_lines(spark, tables_dir, "source_table"), read_landed_files(spark, tables_dir, "source_table"))


def total_adu_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_total(read_lines(spark, tables_dir, "source_table"), read_landed_files(spark, tables_dir, "source_table"))


def adu_sum_per_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_totals(read_lines(spark, tables_dir, "source_table"))


def whole_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_contents(read_lines(spark, tables_dir, "source_table"), read_landed_files(spark, tables_dir, "source_table"))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_file_line_stats(tagged_lines(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


def input_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_line_counts(tagged_lines(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(tagged_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies_of_earlier_files(tagged_lines(spark, tables_dir, ("path", "modified_at", "line_no", "line")))


# Reference SQL (DuckDB, tables as views under their own names).

FILE_SUMS_SQL = f"""
WITH {SOURCE_TABLE_CTE},
sums AS (SELECT path, sum(adu::HUGEINT) AS total FROM src WHERE valid GROUP BY path)
SELECT l.path, CAST(coalesce(total, 0) AS DECIMAL(38,0)) AS total,
       l.path || ': sum of values 2d field = ' || CAST(coalesce(total, 0) AS VARCHAR) AS report
FROM landed_files l LEFT JOIN sums USING (path) WHERE l.dataset = 'source_table'"""

TOTAL_ADU_SUM_SQL = f"""
WITH {SOURCE_TABLE_CTE}
SELECT CAST(coalesce((SELECT sum(adu::HUGEINT) FROM src WHERE valid), 0) AS DECIMAL(38,0)) AS total,
       (SELECT count(*) FROM src WHERE valid) AS n_summed,
       (SELECT count(*) FROM src WHERE NOT valid AND NOT blank) AS n_rejected,
       (SELECT count(*) FROM landed_files WHERE dataset = 'source_table') AS n_files"""

ADU_SUM_PER_VISIT_SQL = f"""
WITH s AS (SELECT string_split(line, ',') AS f FROM source_table_lines),
ok AS (SELECT {as_int_sql('f[2]')} AS adu, {as_int_sql('f[3]')} AS ccd_visit_id FROM s WHERE len(f) >= 3)
SELECT ccd_visit_id, CAST(sum(adu::HUGEINT) AS DECIMAL(38,0)) AS total, count(*) AS n_lines
FROM ok WHERE adu IS NOT NULL AND ccd_visit_id IS NOT NULL GROUP BY ccd_visit_id"""

WHOLE_FILE_CONTENTS_SQL = """
WITH per AS (
  SELECT path, string_agg(line || chr(10), '' ORDER BY line_no) AS content, count(*) AS n_lines
  FROM source_table_lines GROUP BY path)
SELECT l.path, coalesce(content, '') AS content, coalesce(n_lines, 0) AS n_lines,
       length(coalesce(content, '')) AS n_chars
FROM landed_files l LEFT JOIN per USING (path) WHERE l.dataset = 'source_table'"""

_ALL_LINES = """
all_lines AS (
  SELECT 'object_wide' AS dataset, path, modified_at, line_no, line FROM object_wide_lines
  UNION ALL SELECT 'object', path, modified_at, line_no, line FROM object_lines
  UNION ALL SELECT 'forced_source', path, modified_at, line_no, line FROM forced_source_lines
  UNION ALL SELECT 'source_table', path, modified_at, line_no, line FROM source_table_lines)"""

FILE_LINE_STATS_SQL = f"""
WITH {_ALL_LINES},
per AS (SELECT path, count(*) AS n_lines, count(*) FILTER (line = '') AS n_blank,
               count(DISTINCT line) AS n_distinct, sum(length(line) + 1) AS n_chars
        FROM all_lines GROUP BY path)
SELECT l.path, l.dataset, coalesce(n_lines, 0) AS n_lines, coalesce(n_blank, 0) AS n_blank,
       coalesce(n_distinct, 0) AS n_distinct, CAST(coalesce(n_chars, 0) AS BIGINT) AS n_chars
FROM landed_files l LEFT JOIN per USING (path)"""

INPUT_LINE_COUNTS_SQL = f"""
WITH {_ALL_LINES},
per AS (SELECT dataset, path, count(*) AS n, count(*) FILTER (line = '') AS b FROM all_lines GROUP BY ALL)
SELECT dataset,
       (SELECT count(*) FROM all_lines a WHERE a.dataset = d.dataset) AS n_lines,
       (SELECT count(*) FROM all_lines a WHERE a.dataset = d.dataset AND line = '') AS n_blank,
       count(*) AS n_files,
       count(*) FILTER (per.path IS NULL) AS n_empty_files
FROM (SELECT DISTINCT dataset FROM landed_files) d JOIN landed_files l USING (dataset)
     LEFT JOIN per USING (dataset, path)
GROUP BY dataset"""

DUPLICATE_LINES_SQL = f"""
WITH {_ALL_LINES}
SELECT dataset, line, count(*) AS n_occurrences, count(DISTINCT path) AS n_files
FROM all_lines WHERE line <> '' GROUP BY dataset, line HAVING count(*) >= 2"""

REDELIVERED_FILES_SQL = f"""
WITH {_ALL_LINES},
content AS (
  SELECT dataset, path, min(modified_at) AS modified_at, count(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM all_lines GROUP BY dataset, path),
ranked AS (
  SELECT *, first_value(path) OVER (PARTITION BY dataset, n_lines, body ORDER BY modified_at, path) AS original_path
  FROM content)
SELECT path, dataset, original_path, n_lines FROM ranked WHERE path <> original_path"""

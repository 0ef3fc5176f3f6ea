"""Join export: forced-photometry lines joined to object lines on the source-id text.

Keys are compared as exact text (leading zeros, case and spaces matter; empty keys match
each other) and payload fields travel unchanged, so no value is reformatted by a round
trip through numbers. The forced side is skewed (one bright object holds a large share
of all lines): the join comes last, so that adaptive execution can split its partition, and
counts per key are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.validity import join_lines
from starloom.plans.sql_rules import join_side_cte
from starloom.sinks.text import write_lines, write_set_aside
from starloom.sources.tables import read_lines
from starloom.operators.rows import keep_rejected, keep_valid

KEY = "deep_source_id"
EXPORT_COLUMNS = [KEY, "psf_flux", "ra", "decl"]


def forced_keyed(forced_lines: DataFrame) -> DataFrame:
    return keep_valid(join_lines(forced_lines, {"psf_flux": 3}), [KEY, "psf_flux"])


def objects_keyed(object_lines: DataFrame) -> DataFrame:
    return keep_valid(join_lines(object_lines, {"ra": 2, "decl": 3}), [KEY, "ra", "decl"])


def record(cols=EXPORT_COLUMNS, sep: str = ";"):
    """Fields joined by `sep`; a NULL is written as an empty field so every record has all fields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def joined_records(forced_lines: DataFrame, object_lines: DataFrame, how: str = "inner") -> DataFrame:
    """One row per pair of a valid forced line and a valid object line with equal key text
    (m * n rows for a key on m and n lines); with how='left' unmatched forced lines are kept
    with NULL positions."""
    joined = forced_keyed(forced_lines).join(objects_keyed(object_lines), KEY, how)
    return joined.select(*EXPORT_COLUMNS).withColumn("record", record())


def first_records(forced_lines: DataFrame, object_lines: DataFrame, n: int = 3) -> DataFrame:
    """The n joined rows first in ascending binary order of all four fields (a top-n,
    planned as a per-task top-n merged once)."""
    return joined_records(forced_lines, object_lines).select(*EXPORT_COLUMNS).orderBy(*EXPORT_COLUMNS).limit(n)


def key_join_counts(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Per key text on either side: valid forced lines, valid object lines and their product.

    Both sides are counted before the join, so the join sees one row per key and side and
    a hot key costs nothing extra."""
    f = forced_keyed(forced_lines).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_forced"))
    o = objects_keyed(object_lines).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_object"))
    both = f.join(o, KEY, "full")
    nf = F.coalesce(F.col("n_forced"), F.lit(0)).cast("bigint")
    no = F.coalesce(F.col("n_object"), F.lit(0)).cast("bigint")
    return both.select(KEY, nf.alias("n_forced"), no.alias("n_object"), (nf * no).alias("n_joined"))


@dataclass
class JoinExportReport:
    n_forced_lines: int
    n_object_lines: int
    n_joined: int
    preview: list[str]


def run_join_export(
    forced_lines: DataFrame, object_lines: DataFrame, records_out: str, rejected_out: str
) -> JoinExportReport:
    """Write the joined records as text and report input sizes, the join count and a preview.

    The join is evaluated once: its row count is observed during the write and the preview
    is read back from the written records. Input line counts (blank lines included) are
    separate scans, since an observation under a join can miss rows Spark never reads.
    """
    observation = Observation("join_export")
    joined = joined_records(forced_lines, object_lines).observe(observation, F.count(F.lit(1)).alias("n"))
    write_lines(joined, "record", records_out)
    n_joined = int(observation.get["n"])
    spark = forced_lines.sparkSession
    preview = [r["value"] for r in spark.read.text(records_out).limit(3).collect()]
    rejected = keep_rejected(join_lines(forced_lines, {})).unionByName(keep_rejected(join_lines(object_lines, {})))
    write_set_aside(rejected, rejected_out)
    return JoinExportReport(
        n_forced_lines=forced_lines.count(), n_object_lines=object_lines.count(), n_joined=n_joined, preview=preview
    )


# Queries over a release folder.


def join_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joined_records(read_lines(spark, tables_dir, "forced_source"), read_lines(spark, tables_dir, "object"))


def join_export_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joined_records(read_lines(spark, tables_dir, "forced_source"), read_lines(spark, tables_dir, "object"), how="left")


def join_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_records(read_lines(spark, tables_dir, "forced_source"), read_lines(spark, tables_dir, "object"))


def join_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_join_counts(read_lines(spark, tables_dir, "forced_source"), read_lines(spark, tables_dir, "object"))


# Reference SQL (DuckDB, tables as views under their own names).

_SIDES = (
    join_side_cte("forced", "forced_source_lines", {"psf_flux": 3})
    + ","
    + join_side_cte("objects", "object_lines", {"ra": 2, "decl": 3})
)

JOIN_EXPORT_SQL = f"""
WITH {_SIDES}
SELECT deep_source_id, psf_flux, ra, decl, concat_ws(';', deep_source_id, psf_flux, ra, decl) AS record
FROM forced JOIN objects USING (deep_source_id)"""

JOIN_EXPORT_LEFT_OUTER_SQL = f"""
WITH {_SIDES}
SELECT deep_source_id, psf_flux, ra, decl,
       concat_ws(';', deep_source_id, psf_flux, coalesce(ra, ''), coalesce(decl, '')) AS record
FROM forced LEFT JOIN objects USING (deep_source_id)"""

JOIN_PREVIEW_SQL = f"""
WITH {_SIDES}
SELECT deep_source_id, psf_flux, ra, decl FROM forced JOIN objects USING (deep_source_id)
ORDER BY deep_source_id COLLATE "C", psf_flux COLLATE "C", ra COLLATE "C", decl COLLATE "C" LIMIT 3"""

JOIN_COUNT_PER_KEY_SQL = f"""
WITH {_SIDES},
f AS (SELECT deep_source_id, count(*) AS n_forced FROM forced GROUP BY 1),
o AS (SELECT deep_source_id, count(*) AS n_object FROM objects GROUP BY 1)
SELECT deep_source_id, coalesce(n_forced, 0) AS n_forced, coalesce(n_object, 0) AS n_object,
       coalesce(n_forced, 0) * coalesce(n_object, 0) AS n_joined
FROM f FULL JOIN o USING (deep_source_id)"""

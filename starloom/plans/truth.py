"""Spectroscopic labels against the photometric catalog: label conflicts and the
morphology cross-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.catalog import morphology, wide_objects
from starloom.plans.sql_rules import wide_table_cte
from starloom.sources.tables import read_lines, read_table


def normal_class(c: F.Column) -> F.Column:
    return F.upper(F.trim(c))


def label_conflicts(truth: DataFrame) -> DataFrame:
    """Objects with at least two distinct classes: the sorted classes and their row count.

    Rows are first reduced to (object, class) pairs, so the final grouping holds at most
    a handful of classes per object."""
    pairs = truth.groupBy("object_id", normal_class(F.col("spec_class")).alias("cls")).agg(F.count(F.lit(1)).alias("k"))
    return (
        pairs.groupBy("object_id")
        .agg(F.array_sort(F.collect_list("cls")).alias("classes"), F.sum("k").cast("bigint").alias("n_rows"))
        .where(F.size("classes") >= 2)
    )


def class_vs_morphology(truth: DataFrame, objects: DataFrame) -> DataFrame:
    labels = truth.select("object_id", normal_class(F.col("spec_class")).alias("spec_class")).distinct()
    morph = objects.select("object_id", morphology(F.col("extendedness")).alias("morphology"))
    joined = labels.join(morph, "object_id", "left")
    return joined.groupBy(
        "spec_class", F.coalesce(F.col("morphology"), F.lit("missing")).alias("morphology")
    ).agg(F.count(F.lit(1)).alias("n_objects"))


# Queries over a release folder.


def truth_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_conflicts(read_table(spark, tables_dir, "object_truth"))


def truth_extendedness_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_vs_morphology(read_table(spark, tables_dir, "object_truth"), wide_objects(read_lines(spark, tables_dir, "object_wide")))


# Reference SQL (DuckDB, tables as views under their own names).

TRUTH_LABEL_CONFLICTS_SQL = """
SELECT object_id, list_sort(list(DISTINCT upper(trim(spec_class)))) AS classes, count(*) AS n_rows
FROM object_truth GROUP BY object_id HAVING count(DISTINCT upper(trim(spec_class))) >= 2"""

TRUTH_EXTENDEDNESS_CONFUSION_SQL = f"""
WITH {wide_table_cte()},
labels AS (SELECT DISTINCT object_id, upper(trim(spec_class)) AS spec_class FROM object_truth)
SELECT spec_class,
       CASE WHEN w.object_id IS NULL THEN 'missing' WHEN extendedness IS NULL THEN 'unknown'
            WHEN extendedness < 0.5 THEN 'point' ELSE 'extended' END AS morphology,
       count(*) AS n_objects
FROM labels LEFT JOIN wide_obj w USING (object_id) GROUP BY 1, 2"""

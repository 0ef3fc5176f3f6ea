"""What withdrawing one delivered file would do to the tables built from the landed folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.rows import keep_valid
from starloom.operators.validity import SOURCE_KEY, forced_measurement_lines, object_position_lines, typed_source_lines, wide_table_lines
from starloom.plans.measurements import MEASUREMENT_KEY
from starloom.plans.sql_rules import as_digits, as_finite, as_int, is_finite_decimal, is_int, object_versions_cte, wide_table_cte
from starloom.sources.tables import read_landed_files, read_lines

#: Per folder: the line rule of its table, what identifies a row, and whether the latest line wins the row.
TABLES = {
    "object_wide": (wide_table_lines, ["object_id"], True),
    "object": (object_position_lines, ["object_id"], True),
    "forced_source": (forced_measurement_lines, MEASUREMENT_KEY, False),
    "source_table": (typed_source_lines, SOURCE_KEY, False),
}
COUNTS = ["n_rows", "n_lost", "n_replaced"]


def rows_at_stake(valid: DataFrame, key: list[str], latest_wins: bool) -> DataFrame:
    """Per file, the table rows it has lines for, those no other file has, and those that would
    fall back to a line of another file.

    `valid` has the key, path and modified_at of every valid line. Lines are reduced to one row per
    table row and file before the files of a table row are compared."""
    versions = valid.groupBy(*key, "path").agg(F.max("modified_at").alias("modified_at"))
    row = Window.partitionBy(*key)
    judged = versions.select(
        "path", (F.count(F.lit(1)).over(row) == 1).alias("alone"), F.max(F.struct("modified_at", "path")).over(row)["path"].alias("winner")
    )
    replaced = ~F.col("alone") & (F.col("winner") == F.col("path")) & F.lit(latest_wins)
    return judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("alone").alias("n_lost"), F.count_if(replaced).alias("n_replaced")
    )


def file_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file, empty ones included, with the table rows that hang on it."""
    found = []
    for dataset, (rule, key, latest_wins) in TABLES.items():
        valid = keep_valid(rule(read_lines(spark, tables_dir, dataset)), [*key, "path", "modified_at"])
        counts = rows_at_stake(valid, key, latest_wins)
        found.append(read_landed_files(spark, tables_dir, dataset).select("path", F.lit(dataset).alias("dataset")).join(counts, "path", "left"))
    return reduce(DataFrame.unionByName, found).select("path", "dataset", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))


# Reference SQL (DuckDB, tables as views under their own names): each table row's files side by side.

FILE_WITHDRAWAL_IMPACT_SQL = f"""
WITH {object_versions_cte()}, {wide_table_cte()},
f0 AS (SELECT path, modified_at, string_split(line, ';') AS f FROM forced_source_lines),
f1 AS (SELECT path, modified_at, {{'a': {as_digits('f[1]')}, 'b': {as_digits('f[2]')}, 'c': {as_finite('f[3]')},
              'd': {as_finite('f[4]')}, 'e': {as_digits('f[5]', 'INTEGER')}}} AS k FROM f0 WHERE len(f) >= 5),
s0 AS (SELECT path, modified_at, string_split(line, ',') AS f FROM source_table_lines),
s1 AS (SELECT path, modified_at, {{'a': {as_int('f[1]')}, 'b': {as_int('f[2]')}, 'c': {as_int('f[3]')},
              'd': {as_finite('f[4]')}, 'e': {as_finite('f[5]')}}} AS k
       FROM s0 WHERE len(f) >= 5 AND {is_int('f[1]')} AND {is_int('f[2]')} AND {is_int('f[3]')}
                 AND {is_finite_decimal('f[4]')} AND {is_finite_decimal('f[5]')}),
v AS (SELECT DISTINCT 'w' || object_id AS k, path, modified_at, true AS wins FROM wt1
      UNION ALL SELECT DISTINCT 'o' || object_id, path, modified_at, true FROM obj_v
      UNION ALL SELECT DISTINCT 'f' || CAST(k AS VARCHAR), path, modified_at, false FROM f1
        WHERE k.a IS NOT NULL AND k.b IS NOT NULL AND k.c IS NOT NULL AND k.d IS NOT NULL AND k.e IS NOT NULL
      UNION ALL SELECT DISTINCT 's' || CAST(k AS VARCHAR), path, modified_at, false FROM s1),
g AS (SELECT k, list(path ORDER BY modified_at DESC, path DESC) AS paths FROM v GROUP BY k),
j AS (SELECT v.path, len(paths) = 1 AS alone, wins AND len(paths) > 1 AND paths[1] = v.path AS replaced FROM v JOIN g USING (k))
SELECT l.path, l.dataset, count(alone) AS n_rows, count(*) FILTER (alone) AS n_lost, count(*) FILTER (replaced) AS n_replaced
FROM landed_files l LEFT JOIN j USING (path) GROUP BY 1, 2"""

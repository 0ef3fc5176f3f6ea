"""The object table as it stood after each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.rows import keep_valid
from starloom.operators.validity import object_position_lines
from starloom.plans.sql_rules import object_versions_cte
from starloom.sources.tables import read_lines

STATE = ["ra", "decl", "parent_id", "extendedness"]


def upsert_history(lines: DataFrame) -> DataFrame:
    """One row per object and delivery that holds a valid line of it: its state once that is merged.

    A delivery is a file, numbered from 1 in landing order. As later deliveries win, an object's
    state is the last valid line of its latest delivery. `n_versions` counts its lines so far,
    and `replaced_by` is the delivery that brings its next state, null for the current one: the
    table after delivery k has delivery_no <= k and replaced_by null or above k.

    An object's lines within a delivery are merged before the shuffle, so its history is as
    long as the number of its deliveries, however many lines repeat it."""
    files = lines.select("modified_at", "path").distinct()
    numbered = files.withColumn("delivery_no", F.row_number().over(Window.orderBy("modified_at", "path")).cast("long"))
    valid = keep_valid(object_position_lines(lines), ["object_id", "modified_at", "path", "line_no", *STATE])
    last = F.max_by(F.struct(*STATE), "line_no").alias("state")
    merged = valid.groupBy("object_id", "modified_at", "path").agg(last, F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy("object_id").orderBy("delivery_no")
    return merged.join(numbered, ["modified_at", "path"]).select(
        "object_id", "delivery_no", F.col("path").alias("source_path"), "state.*",
        F.sum("n").over(line).alias("n_versions"), F.lead("delivery_no").over(line).alias("replaced_by"),
    )


def table_after(history: DataFrame, delivery_no: int) -> DataFrame:
    """The object table as it stood once a delivery was merged."""
    replaced = F.col("replaced_by")
    return history.where((F.col("delivery_no") <= delivery_no) & (replaced.isNull() | (replaced > delivery_no)))


def object_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_history(read_lines(spark, tables_dir, "object"))


OBJECT_UPSERT_HISTORY_SQL = f"""
WITH {object_versions_cte()},
d AS (SELECT modified_at, path, row_number() OVER (ORDER BY modified_at, path) AS delivery_no
      FROM (SELECT DISTINCT modified_at, path FROM object_lines)),
v AS (SELECT *, count(*) OVER (PARTITION BY object_id ORDER BY delivery_no) AS n_versions,
             row_number() OVER (PARTITION BY object_id, delivery_no ORDER BY line_no DESC) AS rn
      FROM obj_v JOIN d USING (modified_at, path))
SELECT object_id, delivery_no, path AS source_path, ra, decl, parent_id, extendedness, n_versions,
       lead(delivery_no) OVER (PARTITION BY object_id ORDER BY delivery_no) AS replaced_by
FROM v WHERE rn = 1"""

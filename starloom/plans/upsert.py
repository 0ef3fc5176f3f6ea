"""Upsert of object-export deliveries into the current object table.

The table is a series of snapshots of the current catalog plus a log of the object lines
already merged, keyed by (path, line_no). A run merges only lines not in the log: their
per-object winners are folded into the latest committed snapshot (latest delivery wins,
version counts add up), the new snapshot is written, and the run commits by appending its
lines to the log under the same batch id. Rerunning with the same deliveries finds
nothing new and leaves the table unchanged; a run stopped before its commit leaves a
snapshot no reader uses. Ignored lines are kept aside per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.operators.validity import object_position_lines
from starloom.sinks.text import write_set_aside
from starloom.operators.rows import keep_rejected, keep_valid

ORDER = ["modified_at", "path", "line_no"]
PAYLOAD = ["ra", "decl", "parent_id", "extendedness"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    log = _read(spark, f"{table_dir}/merged")
    if log is None:
        return []
    return [r["batch"] for r in log.select("batch", "committed_at").distinct().orderBy("committed_at").collect()]


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed snapshot (object_id, ra, decl, parent_id, extendedness, source_path, n_versions)."""
    batches = _committed_batches(spark, table_dir)
    if not batches:
        return None
    snap = spark.read.parquet(f"{table_dir}/snapshots/batch={batches[-1]}")
    return snap.select("object_id", *PAYLOAD, "source_path", "n_versions")


def upsert_objects(spark: SparkSession, lines: DataFrame, table_dir: str) -> str | None:
    """Merge new object lines into the table; returns the committed batch id, or None when
    every valid line was merged before."""
    judged = object_position_lines(lines)
    log = _read(spark, f"{table_dir}/merged")
    fresh = judged if log is None else judged.join(log.select("path", "line_no"), ["path", "line_no"], "left_anti")
    fresh_valid = keep_valid(fresh, ["object_id", *ORDER, *PAYLOAD])
    batch = uuid.uuid4().hex
    if fresh_valid.isEmpty():
        if not fresh.isEmpty():
            _set_lines_aside(fresh, table_dir, batch)
        return None
    incoming = fresh_valid.groupBy("object_id").agg(
        F.max(F.struct(*ORDER, *PAYLOAD)).alias("w_new"), F.count(F.lit(1)).alias("n_new")
    )
    batches = _committed_batches(spark, table_dir)
    if batches:
        prev = spark.read.parquet(f"{table_dir}/snapshots/batch={batches[-1]}").select(
            "object_id", F.struct(*ORDER, *PAYLOAD).alias("w_old"), F.col("n_versions").alias("n_old")
        )
        merged = prev.join(incoming, "object_id", "full")
        winner = F.greatest(F.col("w_old"), F.col("w_new"))
        count = F.coalesce(F.col("n_old"), F.lit(0)) + F.coalesce(F.col("n_new"), F.lit(0))
    else:
        merged, winner, count = incoming, F.col("w_new"), F.col("n_new")
    snapshot = merged.select(
        "object_id", *[winner[c].alias(c) for c in (*ORDER, *PAYLOAD)], count.cast("bigint").alias("n_versions")
    ).withColumn("source_path", F.col("path"))
    snapshot.write.mode("errorifexists").parquet(f"{table_dir}/snapshots/batch={batch}")
    _set_lines_aside(fresh, table_dir, batch)
    return batch


def _set_lines_aside(fresh: DataFrame, table_dir: str, batch: str) -> None:
    """Keep the lines that were ignored, and log all lines of the delivery as seen."""
    write_set_aside(keep_rejected(fresh), f"{table_dir}/ignored/batch={batch}")
    fresh.select("path", "line_no", F.lit(batch).alias("batch"), F.current_timestamp().alias("committed_at")).write.mode(
        "append"
    ).parquet(f"{table_dir}/merged")

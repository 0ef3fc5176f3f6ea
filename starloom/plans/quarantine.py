"""Lines of the landed folders that their job cannot use, with the reason.

Each dataset is judged by the rule of the job that reads it: the wide catalog by the
catalog selection, object and forced-photometry lines by the join export, source tables
by the per-file sums (whose blank lines are skipped, not rejected).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.validity import join_lines, source_table_lines, wide_selection_lines
from starloom.plans.sql_rules import SOURCE_TABLE_CTE, wide_selection_cte
from starloom.sources.tables import read_lines
from starloom.operators.rows import keep_rejected

RULES = {
    "object_wide": wide_selection_lines,
    "object": lambda lines: join_lines(lines, {}),
    "forced_source": lambda lines: join_lines(lines, {}),
    "source_table": source_table_lines,
}


def set_aside(dataset: str, lines: DataFrame) -> DataFrame:
    judged = RULES[dataset](lines)
    return keep_rejected(judged).select(F.lit(dataset).alias("dataset"), "path", "line_no", "line", "reason")


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [set_aside(ds, read_lines(spark, tables_dir, ds)) for ds in RULES])


# Reference SQL (DuckDB, tables as views under their own names).

LINE_QUARANTINE_SQL = f"""
WITH {wide_selection_cte()}, {SOURCE_TABLE_CTE},
other_lines AS (
  SELECT 'object' AS dataset, path, line_no, line FROM object_lines
  UNION ALL SELECT 'forced_source', path, line_no, line FROM forced_source_lines)
SELECT 'object_wide' AS dataset, path, line_no, line, reason FROM wide WHERE NOT valid
UNION ALL
SELECT dataset, path, line_no, line, CASE WHEN line = '' THEN 'blank' ELSE 'short' END
FROM other_lines WHERE len(string_split(line, ';')) < 3
UNION ALL
SELECT 'source_table', path, line_no, line, reason FROM src WHERE reason IS NOT NULL"""

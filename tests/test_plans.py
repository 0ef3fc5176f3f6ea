"""Physical plans: single scans, pruned columns, no Python evaluation in the hot path."""

import re

import pytest

from starloom.plans import catalog, export, files, measurements, photometry, primitives, selection, sky

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_counts_scan_once_and_read_only_the_line(spark, sf0001):
    plan = plan_of(selection.catalog_selection(spark, sf0001))
    assert plan.count("FileScan") == 1
    assert re.search(r"ReadSchema: struct<line:string>", plan)
    assert not PYTHON_NODES.search(plan)


def test_file_sums_use_line_rows_not_whole_files(spark, sf0001):
    plan = plan_of(files.file_sums(spark, sf0001))
    assert "wholetext" not in plan.lower()
    assert "ReadSchema: struct<path:string,line:string>" in plan
    assert not PYTHON_NODES.search(plan)


def test_join_export_reads_each_input_once(spark, sf0001):
    plan = plan_of(export.join_export(spark, sf0001))
    assert plan.count("forced_source_lines.parquet") == 1
    assert plan.count("object_lines.parquet") == 1
    assert not PYTHON_NODES.search(plan)


@pytest.mark.parametrize(
    "query",
    [
        catalog.wide_catalog_to_table, catalog.object_catalog_upsert, catalog.wide_field_profile,
        measurements.forced_source_to_table, measurements.forced_visit_join, measurements.join_export_current_objects,
        photometry.variability_chi2, photometry.light_curves, photometry.visit_quality_summary,
        sky.crossmatch_wide_to_objects, sky.neighbor_pairs,
    ],
)
def test_no_python_evaluation(spark, sf0001, query):
    assert not PYTHON_NODES.search(plan_of(query(spark, sf0001)))


def test_parse_stays_in_one_projection(spark, sf0001):
    # The validity flag is read after the parse, never copied into a filter below it.
    plan = plan_of(measurements.forced_source_to_table(spark, sf0001))
    assert plan.count("split(line") == 1


def test_counting_files_reads_no_lines(spark, sf0001):
    plan = plan_of(primitives.count_files(spark, sf0001))
    assert "landed_files.parquet" in plan and "source_table_lines" not in plan

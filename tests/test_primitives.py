"""Each building block of the core jobs, as a query over the release, matches its SQL."""

import pytest

from compare import assert_same_rows
from starloom.plans import primitives

NAMES = [
    "scan_text_lines", "scan_delimited", "scan_whole_files", "sink_text", "project_id", "project_measure",
    "project_key_value", "project_key_packed", "format_records", "format_file_report", "filter_id_above",
    "filter_measure_above", "filter_open_range", "join_inner", "count_rows", "sum_per_file", "count_files",
    "preview_rows", "cache_reuse", "job_catalog_selection", "job_file_sums", "job_join_export",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    query = getattr(primitives, name)
    sql = getattr(primitives, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, sf001), sf001, sql, digits=None)

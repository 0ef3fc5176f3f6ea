"""Every query with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from compare import assert_same_rows
from starloom.plans import export, files, quarantine, selection

CASES = {
    "catalog_selection": (selection.catalog_selection, selection.CATALOG_SELECTION_SQL),
    "wide_catalog_fields": (selection.wide_catalog_fields, selection.WIDE_CATALOG_FIELDS_SQL),
    "selected_ids_export": (selection.selected_ids_export, selection.SELECTED_IDS_EXPORT_SQL),
    "selection_counts_per_file": (selection.selection_counts_per_file, selection.SELECTION_COUNTS_PER_FILE_SQL),
    "file_sums": (files.file_sums, files.FILE_SUMS_SQL),
    "total_adu_sum": (files.total_adu_sum, files.TOTAL_ADU_SUM_SQL),
    "adu_sum_per_visit": (files.adu_sum_per_visit, files.ADU_SUM_PER_VISIT_SQL),
    "whole_file_contents": (files.whole_file_contents, files.WHOLE_FILE_CONTENTS_SQL),
    "file_line_stats": (files.file_line_stats, files.FILE_LINE_STATS_SQL),
    "input_line_counts": (files.input_line_counts, files.INPUT_LINE_COUNTS_SQL),
    "duplicate_lines": (files.duplicate_lines, files.DUPLICATE_LINES_SQL),
    "redelivered_files": (files.redelivered_files, files.REDELIVERED_FILES_SQL),
    "join_export": (export.join_export, export.JOIN_EXPORT_SQL),
    "join_export_left_outer": (export.join_export_left_outer, export.JOIN_EXPORT_LEFT_OUTER_SQL),
    "join_preview": (export.join_preview, export.JOIN_PREVIEW_SQL),
    "join_count_per_key": (export.join_count_per_key, export.JOIN_COUNT_PER_KEY_SQL),
    "line_quarantine": (quarantine.line_quarantine, quarantine.LINE_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    query, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables), tables, sql)

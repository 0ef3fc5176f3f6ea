"""Catalog queries return the same rows as their reference SQL."""

import pytest

from compare import assert_same_rows
from starloom.plans import catalog

CASES = {
    "wide_catalog_to_table": (catalog.wide_catalog_to_table, catalog.WIDE_CATALOG_TO_TABLE_SQL),
    "object_catalog_upsert": (catalog.object_catalog_upsert, catalog.OBJECT_CATALOG_UPSERT_SQL),
    "current_objects_text_export": (catalog.current_objects_text_export, catalog.CURRENT_OBJECTS_TEXT_EXPORT_SQL),
    "catalog_id_reconciliation": (catalog.catalog_id_reconciliation, catalog.CATALOG_ID_RECONCILIATION_SQL),
    "position_revisions": (catalog.position_revisions, catalog.POSITION_REVISIONS_SQL),
    "extendedness_counts": (catalog.extendedness_counts, catalog.EXTENDEDNESS_COUNTS_SQL),
    "ellipticity_histogram": (catalog.ellipticity_histogram, catalog.ELLIPTICITY_HISTOGRAM_SQL),
    "brightest_objects": (catalog.brightest_objects, catalog.BRIGHTEST_OBJECTS_SQL),
    "color_indices": (catalog.color_indices, catalog.COLOR_INDICES_SQL),
    "deblend_families": (catalog.deblend_families, catalog.DEBLEND_FAMILIES_SQL),
    "wide_field_profile": (catalog.wide_field_profile, catalog.WIDE_FIELD_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    query, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables), tables, sql, digits=None, rel=1e-9)

"""Measurement, photometry, label and sky queries return the same rows as their reference SQL."""

import pytest

from compare import assert_same_rows
from starloom.plans import measurements, photometry, sky, truth

CASES = {
    "forced_source_to_table": (measurements.forced_source_to_table, measurements.FORCED_SOURCE_TO_TABLE_SQL),
    "forced_visit_join": (measurements.forced_visit_join, measurements.FORCED_VISIT_JOIN_SQL),
    "join_export_current_objects": (measurements.join_export_current_objects, measurements.JOIN_EXPORT_CURRENT_OBJECTS_SQL),
    "forced_without_object": (measurements.forced_without_object, measurements.FORCED_WITHOUT_OBJECT_SQL),
    "objects_without_measurements": (measurements.objects_without_measurements, measurements.OBJECTS_WITHOUT_MEASUREMENTS_SQL),
    "measurements_per_object": (measurements.measurements_per_object, measurements.MEASUREMENTS_PER_OBJECT_SQL),
    "orphan_visit_measurements": (measurements.orphan_visit_measurements, measurements.ORPHAN_VISIT_MEASUREMENTS_SQL),
    "selected_objects_export": (measurements.selected_objects_export, measurements.SELECTED_OBJECTS_EXPORT_SQL),
    "measurements_by_night_table": (measurements.measurements_by_night_table, measurements.MEASUREMENTS_BY_NIGHT_TABLE_SQL),
    "late_delivery_report": (measurements.late_delivery_report, measurements.LATE_DELIVERY_REPORT_SQL),
    "calibrated_magnitudes": (photometry.calibrated_magnitudes, photometry.CALIBRATED_MAGNITUDES_SQL),
    "object_band_flux_stats": (photometry.object_band_flux_stats, photometry.OBJECT_BAND_FLUX_STATS_SQL),
    "variability_chi2": (photometry.variability_chi2, photometry.VARIABILITY_CHI2_SQL),
    "variable_candidates": (photometry.variable_candidates, photometry.VARIABLE_CANDIDATES_SQL),
    "flux_outlier_measurements": (photometry.flux_outlier_measurements, photometry.FLUX_OUTLIER_MEASUREMENTS_SQL),
    "detection_counts": (photometry.detection_counts, photometry.DETECTION_COUNTS_SQL),
    "light_curves": (photometry.light_curves, photometry.LIGHT_CURVES_SQL),
    "visit_quality_summary": (photometry.visit_quality_summary, photometry.VISIT_QUALITY_SUMMARY_SQL),
    "band_night_summary": (photometry.band_night_summary, photometry.BAND_NIGHT_SUMMARY_SQL),
    "forced_flag_summary": (photometry.forced_flag_summary, photometry.FORCED_FLAG_SUMMARY_SQL),
    "truth_label_conflicts": (truth.truth_label_conflicts, truth.TRUTH_LABEL_CONFLICTS_SQL),
    "truth_extendedness_confusion": (truth.truth_extendedness_confusion, truth.TRUTH_EXTENDEDNESS_CONFUSION_SQL),
    "cone_search": (sky.cone_search, sky.CONE_SEARCH_SQL),
    "sky_density_map": (sky.sky_density_map, sky.SKY_DENSITY_MAP_SQL),
    "neighbor_pairs": (sky.neighbor_pairs, sky.NEIGHBOR_PAIRS_SQL),
    "crossmatch_wide_to_objects": (sky.crossmatch_wide_to_objects, sky.CROSSMATCH_WIDE_TO_OBJECTS_SQL),
    "friends_of_friends_groups": (sky.friends_of_friends_groups, sky.FRIENDS_OF_FRIENDS_GROUPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    query, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables), tables, sql, digits=None, rel=1e-7)

"""Learned products: hold-out discipline, quality on held-out labels, k-means fixed point."""

import math

import pytest
from pyspark.sql import functions as F

from starloom.plans import learning
from starloom.plans.catalog import wide_objects
from starloom.sources.tables import read_lines, read_table


@pytest.fixture(scope="module")
def catalog(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    objects = wide_objects(read_lines(spark, tables, "object_wide")).cache()
    truth = read_table(spark, tables, "object_truth")
    yield objects, truth
    objects.unpersist()


def test_training_excludes_held_out_objects(catalog):
    objects, truth = catalog
    feats = learning.features(objects)
    held = learning.held_out_ids(truth)
    assert held.count() > 0
    for rows in (learning.classifier_training_rows(feats, truth), learning.redshift_training_rows(feats, truth)):
        assert rows.join(held, "object_id").count() == 0


def test_classifier_meets_quality_bar_on_held_out_objects(catalog):
    objects, truth = catalog
    out, evaluation = learning.classify(objects, truth)
    assert out.count() == objects.count()
    assert out.where(~F.col("predicted_class").isin(*learning.CLASSES)).count() == 0
    assert out.where((F.col("p_star") < 0) | (F.col("p_star") > 1)).count() == 0
    report = learning.classifier_report(evaluation)
    assert report.n_held_out >= 50
    assert report.accuracy >= 0.90
    assert report.star_accuracy >= 0.93


def test_photo_z_meets_quality_bar_on_held_out_galaxies(catalog):
    objects, truth = catalog
    out, evaluation = learning.photo_z(objects, truth)
    assert out.count() == objects.where(F.col("extendedness") >= 0.5).count()
    assert out.where(F.col("z_pred") < 0).count() == 0
    report = learning.redshift_report(evaluation)
    assert report.n_held_out >= 50
    assert report.nmad <= 0.10
    assert report.outlier_share <= 0.10


def test_colour_clusters_are_a_fixed_point(catalog):
    objects, _ = catalog
    rows = learning.colour_clusters(objects).collect()
    cols = learning.COLOUR_COLUMNS
    pts = {r["object_id"]: r for r in learning.colours(objects).collect()}
    centres = {r["cluster"]: [r[f"c_{c}"] for c in cols] for r in rows}
    assert sorted(centres) == [0, 1, 2, 3]
    sums = {k: [0.0] * 4 for k in centres}
    counts = {k: 0 for k in centres}
    for r in rows:
        p = [pts[r["object_id"]][c] for c in cols]
        d = {k: sum((a - b) ** 2 for a, b in zip(p, centre)) for k, centre in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-12
        counts[r["cluster"]] += 1
        sums[r["cluster"]] = [s + a for s, a in zip(sums[r["cluster"]], p)]
    for k, centre in centres.items():
        mean = [s / counts[k] for s in sums[k]]
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(mean, centre))

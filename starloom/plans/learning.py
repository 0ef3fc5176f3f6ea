"""Learned catalog products: star/galaxy/quasar classes, photometric redshifts and colour
clusters, trained with Spark ML on the typed wide catalog.

Labels come from spectroscopy. Objects with any label observed on or after the hold-out
date never enter training, and the jobs report their accuracy on exactly those objects.
Training uses Spark ML's distributed tree learners (per-feature histograms aggregated
across executors), so the catalog is never gathered in one place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.photometry import colour, magnitude
from starloom.plans.catalog import BANDS, colours, wide_objects
from starloom.plans.truth import normal_class
from starloom.session import materialize
from starloom.sources.tables import read_lines, read_table

LOG = logging.getLogger(__name__)
HOLD_OUT_FROM = "2026-07-01T00:00:00Z"
CLASSES = ["GALAXY", "QSO", "STAR"]
# Value standing in for a missing feature; trees learn to route it.
MISSING = -99.0
COLOUR_COLUMNS = ["u_g", "g_r", "r_i", "i_z"]


def features(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per object: morphology, ellipticity, colours of adjacent bands and magnitudes,
    with MISSING for what cannot be computed. Columns named in `keep` stay as they are."""
    mags = [magnitude(F.col(f"{b}_flux_ps")).alias(f"mag_{b}") for b in BANDS]
    pairs = list(zip(BANDS[:-1], BANDS[1:]))
    cols = [colour(F.col(f"{a}_flux_ps"), F.col(f"{b}_flux_ps")).alias(f"c_{a}{b}") for a, b in pairs]
    out = objects.select("object_id", *keep, "extendedness", "ue1_sg", *mags, *cols)
    names = [c for c in out.columns if c not in ("object_id", *keep)]
    return out.select("object_id", *keep, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in names])


def feature_names(feats: DataFrame) -> list[str]:
    return [c for c in feats.columns if c != "object_id"]


def held_out_ids(truth: DataFrame, hold_out_from: str = HOLD_OUT_FROM) -> DataFrame:
    return truth.where(F.col("observed_on") >= F.lit(hold_out_from).cast("timestamp")).select("object_id").distinct()


def majority_labels(truth: DataFrame) -> DataFrame:
    """Most frequent class per object (trimmed, upper-cased), ties to the alphabetically first."""
    counts = truth.groupBy("object_id", normal_class(F.col("spec_class")).alias("cls")).agg(F.count(F.lit(1)).alias("k"))
    best = counts.groupBy("object_id").agg(F.min(F.struct((-F.col("k")).alias("nk"), F.col("cls").alias("cls"))).alias("_b"))
    return best.select("object_id", F.col("_b")["cls"].alias("label"))


def classifier_training_rows(feats: DataFrame, truth: DataFrame) -> DataFrame:
    """Labelled objects without any label observed on or after the hold-out date."""
    return feats.join(majority_labels(truth), "object_id").join(held_out_ids(truth), "object_id", "left_anti")


def redshift_training_rows(feats: DataFrame, truth: DataFrame) -> DataFrame:
    return feats.join(redshift_targets(truth), "object_id").join(held_out_ids(truth), "object_id", "left_anti")


@dataclass
class ClassifierReport:
    n_held_out: int
    accuracy: float
    star_accuracy: float


def classify(objects: DataFrame, truth: DataFrame, seed: int = 7, n_trees: int = 80) -> tuple[DataFrame, DataFrame]:
    """Predicted class and P(STAR) for every object; also returns the held-out evaluation rows.

    The feature table is written once to the shared checkpoint folder, so training and
    scoring read it instead of parsing the catalog twice."""
    feats = materialize(features(objects), "classifier-features")
    labels = majority_labels(truth)
    held = held_out_ids(truth)
    train = materialize(classifier_training_rows(feats, truth), "classifier-training")
    names = feature_names(feats)
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=names, outputCol="x")
    forest = RandomForestClassifier(
        featuresCol="x", labelCol="y", numTrees=n_trees, maxDepth=8, seed=seed, featureSubsetStrategy="sqrt"
    )
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    classes = model.stages[0].labelsArray[0]
    scored = PipelineModel(stages=model.stages[1:]).transform(feats)
    probs = vector_to_array(F.col("probability"))
    predicted = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    star = classes.index("STAR") if "STAR" in classes else None
    p_star = probs[star] if star is not None else F.lit(0.0)
    out = scored.select("object_id", predicted.alias("predicted_class"), p_star.cast("double").alias("p_star"))
    out = materialize(out, "classes")
    evaluation = out.join(held, "object_id").join(labels, "object_id")
    return out, evaluation


def classifier_report(evaluation: DataFrame) -> ClassifierReport:
    row = evaluation.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("acc"),
        F.avg(((F.col("predicted_class") == "STAR") == (F.col("label") == "STAR")).cast("double")).alias("star"),
    ).first()
    return ClassifierReport(int(row["n"]), float(row["acc"] or 0.0), float(row["star"] or 0.0))


@dataclass
class RedshiftReport:
    n_held_out: int
    nmad: float
    outlier_share: float


def redshift_targets(truth: DataFrame) -> DataFrame:
    good = truth.where(
        (normal_class(F.col("spec_class")) == "GALAXY") & F.col("redshift").isNotNull() & (F.col("z_quality") >= 3)
    )
    return good.groupBy("object_id").agg(F.avg("redshift").alias("z"))


def photo_z(objects: DataFrame, truth: DataFrame, seed: int = 11, n_trees: int = 80) -> tuple[DataFrame, DataFrame]:
    """Redshift estimates for extended objects; also returns the held-out evaluation rows."""
    any_flux = F.coalesce(*[F.col(f"{b}_flux_ps") for b in BANDS]).isNotNull()
    extended = materialize(objects.where(F.col("extendedness") >= 0.5).withColumn("_has_flux", any_flux), "redshift-objects")
    feats = features(extended, keep=("_has_flux",))
    names = feature_names(feats.drop("_has_flux"))
    targets = redshift_targets(truth)
    held = held_out_ids(truth)
    train = materialize(redshift_training_rows(feats, truth), "redshift-training")
    assembler = VectorAssembler(inputCols=names, outputCol="x")
    forest = RandomForestRegressor(featuresCol="x", labelCol="z", numTrees=n_trees, maxDepth=10, seed=seed)
    model = Pipeline(stages=[assembler, forest]).fit(train)
    scored = model.transform(feats)
    z_pred = F.when(F.col("_has_flux"), F.greatest(F.col("prediction"), F.lit(0.0)))
    out = materialize(scored.select("object_id", z_pred.cast("double").alias("z_pred")), "redshifts")
    evaluation = out.where(F.col("z_pred").isNotNull()).join(held, "object_id").join(targets, "object_id")
    return out, evaluation


def redshift_report(evaluation: DataFrame) -> RedshiftReport:
    dz = F.abs(F.col("z_pred") - F.col("z")) / (F.lit(1.0) + F.col("z"))
    row = evaluation.agg(
        F.count(F.lit(1)).alias("n"),
        F.median(dz).alias("med"),
        F.avg((dz > 0.15).cast("double")).alias("out"),
    ).first()
    return RedshiftReport(int(row["n"]), 1.4826 * float(row["med"] or 0.0), float(row["out"] or 0.0))


def colour_clusters(objects: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """K-means in colour space carried to an exact fixed point.

    Spark ML's k-means|| gives the starting centres; Lloyd rounds then continue until the
    assignment no longer changes, so every centre is exactly the mean of its points and
    every point sits with a nearest centre. Each round is one pass over the points plus a
    k-row aggregate; the points are written once so rounds never re-parse the catalog.
    """
    complete = F.col(COLOUR_COLUMNS[0]).isNotNull()
    for c in COLOUR_COLUMNS[1:]:
        complete = complete & F.col(c).isNotNull()
    pts = materialize(colours(objects).where(complete), "colour-points")
    vec = VectorAssembler(inputCols=COLOUR_COLUMNS, outputCol="x").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="x", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = None
    while True:
        assigned = _assign(pts, centres)
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in COLOUR_COLUMNS]).collect()
        new = [list(c) for c in centres]
        for row in means:
            new[row["cluster"]] = [float(row[c]) for c in COLOUR_COLUMNS]
        if len(means) < k:
            raise RuntimeError("a colour cluster became empty")
        # Sums merge in task-completion order, so means can wobble in the last bits;
        # a fixed point is reached once no coordinate moves beyond that rounding.
        moved = max(abs(a - b) / max(1.0, abs(b)) for cn, co in zip(new, centres) for a, b in zip(cn, co))
        centres = new
        if moved <= 1e-12:
            break
    out = _assign(pts, centres)
    centre_cols = [
        F.element_at(F.array(*[F.lit(c[j]) for c in centres]), F.col("cluster") + 1).alias(f"c_{name}")
        for j, name in enumerate(COLOUR_COLUMNS)
    ]
    return out.select("object_id", F.col("cluster").cast("int").alias("cluster"), *centre_cols)


def _assign(pts: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Index of the nearest centre (first on ties) as a built-in expression."""
    d2 = [
        sum((F.col(c) - F.lit(centre[j])) * (F.col(c) - F.lit(centre[j])) for j, c in enumerate(COLOUR_COLUMNS))
        for centre in centres
    ]
    best = F.lit(0)
    best_d = d2[0]
    for i in range(1, len(d2)):
        best = F.when(d2[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d2[i])
    return pts.withColumn("cluster", best)


# Queries over a release folder.


def star_galaxy_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every object; logs how well held-out objects are classified."""
    objects = wide_objects(read_lines(spark, tables_dir, "object_wide"))
    out, evaluation = classify(objects, read_table(spark, tables_dir, "object_truth"))
    LOG.info("held-out objects: %s", classifier_report(evaluation))
    return out


def photometric_redshift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated redshift of every extended object; logs the errors for held-out objects."""
    objects = wide_objects(read_lines(spark, tables_dir, "object_wide"))
    out, evaluation = photo_z(objects, read_table(spark, tables_dir, "object_truth"))
    LOG.info("held-out objects: %s", redshift_report(evaluation))
    return out


def color_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_clusters(wide_objects(read_lines(spark, tables_dir, "object_wide")))

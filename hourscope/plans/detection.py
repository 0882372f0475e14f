"""Detector jobs: scaling, sampling, neighbours, LOF, density noise, z-score signal, reviewer labels.

Each job takes ``(spark, data_dir)``.  The per-entry feature table is built
once and the few columns a detector reads are checkpointed to the shared
checkpoint folder, so the neighbour search (which reads its points several
times) neither recomputes the feature plan nor depends on a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.operators import detectors, forest, reviewer
from hourscope.operators.reviewer import label_column
from hourscope.operators.spreading import label_spreading
from hourscope.operators.neighbors import knn
from hourscope.plans.features import entry_features
from hourscope.plans.workload import load_clean_entries
from hourscope.session import cut_lineage, path_exists, scratch_path, settled


def feature_table(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return settled(lambda: entry_features(load_clean_entries(spark, data_dir)).select("upload_id", "row_index", *cols))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = detectors.DBSCAN_FEATURES
    out = detectors.standard_scale(feature_table(spark, data_dir, cols), cols)
    return out.select("upload_id", "row_index", *[f"{c}_scaled" for c in cols])


def seeded_sample(spark: SparkSession, data_dir: str, k: int = 20000, seed: int = 42) -> DataFrame:
    entries = cut_lineage(load_clean_entries(spark, data_dir).select("upload_id", "row_index"))
    return detectors.seeded_sample(entries, k, seed).select("upload_id", "row_index",
                                                             F.col("sample_rank").cast("int"))


def knn_join(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    pts = detectors.points(feature_table(spark, data_dir, detectors.LOF_FEATURES), detectors.LOF_FEATURES)
    pts = cut_lineage(pts)
    return knn(pts, k)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.local_outlier_factor(feature_table(spark, data_dir, detectors.LOF_FEATURES))


def lof_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    lof = settled(lambda: local_outlier_factor(spark, data_dir))
    return detectors.robust_minmax(lof, "lof_raw", "lof_norm").select("upload_id", "row_index", "lof_norm")


def dbscan_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.dbscan_noise(feature_table(spark, data_dir, detectors.DBSCAN_FEATURES))


def dbscan_projected_noise(spark: SparkSession, data_dir: str, sample_size: int = 20000) -> DataFrame:
    return detectors.dbscan_projected_noise(feature_table(spark, data_dir, detectors.DBSCAN_FEATURES),
                                            sample_size=sample_size)


def zscore_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = entry_features(load_clean_entries(spark, data_dir))
    return feats.select("upload_id", "row_index", "zscore_max", "zscore_flag_moderate", "zscore_flag_severe",
                        "zscore_norm")


def reviewer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir)
    return entries.select("upload_id", "row_index", label_column().alias("label"))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry features with reviewer labels and target encodings, checkpointed."""
    cols = [c for c in reviewer.REVIEWER_FEATURES if not c.endswith("_enc")]
    return settled(lambda: reviewer.target_encode(
        feature_table(spark, data_dir, ["label", *reviewer.ENCODED_FIELDS, *cols])))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored, because the prior, every field's counts and the result read the entries.
    entries = cut_lineage(load_clean_entries(spark, data_dir).select(
        "upload_id", "row_index", *reviewer.ENCODED_FIELDS, label_column().alias("label")))
    out = reviewer.target_encode(entries)
    return out.select("upload_id", "row_index", *[f"{c}_enc" for c in reviewer.ENCODED_FIELDS])


def reviewer_model_select(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_clean_entries(spark, data_dir).withColumn("label", label_column())
    return reviewer.model_select(entries)


def reviewer_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic regression per upload whose labels select it; every entry scored."""
    feats = labelled_features(spark, data_dir)
    kinds = reviewer.model_select(feats).filter(F.col("model_kind") == "logistic_regression").select("upload_id")
    rows = cut_lineage(reviewer.design_matrix(feats.join(kinds, "upload_id", "left_semi")))
    beta = reviewer.fit_logistic(rows)
    return reviewer.score_logistic(rows, beta)


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score and flag per entry over nine workload features, fitted per upload."""
    pts = detectors.points(feature_table(spark, data_dir, detectors.FOREST_FEATURES), detectors.FOREST_FEATURES)
    return forest.isolation_forest(pts)


def reviewer_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spreading per upload whose labels select it (few flagged labels); every entry scored."""
    feats = labelled_features(spark, data_dir)
    kinds = reviewer.model_select(feats).filter(F.col("model_kind") == "label_spreading").select("upload_id")
    rows = cut_lineage(reviewer.design_matrix(feats.join(kinds, "upload_id", "left_semi")))
    return label_spreading(rows)


def reviewer_model_reuse(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the reviewer model once (on the lowest upload whose labels support logistic regression),
    save it, and score every later upload with the saved encoders, scaler and coefficients.

    When ``model_dir`` already holds a model it is reused as is; nothing is retrained.
    """
    model_dir = model_dir or scratch_path(spark, "reviewer-model")
    cols = [c for c in reviewer.REVIEWER_FEATURES if not c.endswith("_enc")]
    base = feature_table(spark, data_dir, ["label", *reviewer.ENCODED_FIELDS, *cols])
    if not path_exists(spark, f"{model_dir}/model"):
        kinds = reviewer.model_select(base)
        first = kinds.filter(F.col("model_kind") == "logistic_regression").agg(F.min("upload_id")).first()[0]
        if first is None:
            return spark.createDataFrame([], "upload_id long, row_index long, reviewer_proba double, "
                                             "model_upload_id long")
        encoded = reviewer.target_encode(base.filter(F.col("upload_id") == first))
        reviewer.save_model(encoded, first, model_dir)
    scored = reviewer.score_saved(base, model_dir)
    trained = scored.select("model_upload_id").first()
    return scored if trained is None else scored.filter(F.col("upload_id") > F.col("model_upload_id"))

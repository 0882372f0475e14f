"""A model learned from reviewer comments, one per upload.

Labels come from reviewer comments (approved 0, flagged 1).  Text fields are
target-encoded per upload, features are standardised per upload, and the
model kind is chosen from the label counts.

Logistic regression is fitted for all uploads at once with Newton's method.
Each iteration is one pass over the labelled rows: every task adds up its
rows' gradient and Hessian per upload in NumPy, and one task per upload adds
these sums (one small matrix for each task) and solves the Newton step.  Only
the coefficient table (one row per upload) crosses iterations, and it is
checkpointed each time to keep the lineage short.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hourscope.functions.catalogue import APPROVED_COMMENTS, FLAGGED_COMMENTS
from hourscope.operators.detectors import LOF_FEATURES, standard_scale
from hourscope.session import cut_lineage, ship_package

ENCODED_FIELDS = ["task", "client", "product", "department"]
EXTRA_FEATURES = ["daily_unique_clients", "daily_unique_tasks", "daily_max_single_entry", "emp_mean_daily_hours",
                  "emp_std_daily_hours", "dept_mean_daily_hours", "emp_mean_entry_hours", "weekend_frequency_30d",
                  "hours_deviation_from_8", "day_of_week", "is_holiday", "is_leave", "is_internal",
                  "impossible_flag", "suspicious_round_hours"]
REVIEWER_FEATURES = LOF_FEATURES + EXTRA_FEATURES + [f"{c}_enc" for c in ENCODED_FIELDS]
SMOOTHING = 10.0
MIN_LABELS = 30
MIN_POSITIVES_FOR_LOGISTIC = 100


def label_column(comment: str = "reviewer_comment") -> Column:
    """0 for an approving comment, 1 for a flagging one, null otherwise (whole text, case ignored)."""
    text = F.lower(F.trim(F.regexp_replace(F.coalesce(F.col(comment), F.lit("")), r"(?U)\s+", " ")))
    return (F.when(text.isin(*APPROVED_COMMENTS), F.lit(0))
            .when(text.isin(*FLAGGED_COMMENTS), F.lit(1))).cast("int")


def target_encode(df: DataFrame, fields: list[str] = ENCODED_FIELDS, label: str = "label") -> DataFrame:
    """Adds ``<field>_enc``: (positives + 10 prior) / (labelled + 10) per lower-cased value; prior if unseen."""
    labelled = df.filter(F.col(label).isNotNull())
    prior = df.groupBy("upload_id").agg(F.coalesce(F.avg(label), F.lit(0.5)).alias("_prior"))
    out = df.join(prior, "upload_id", "left")
    for f in fields:
        key = F.lower(F.col(f))
        stats = labelled.groupBy("upload_id", key.alias(f"_{f}_key")).agg(
            F.sum(label).alias("_pos"), F.count(F.lit(1)).alias("_cnt"))
        out = out.withColumn(f"_{f}_key", key).join(stats, ["upload_id", f"_{f}_key"], "left")
        enc = (F.col("_pos") + SMOOTHING * F.col("_prior")) / (F.col("_cnt") + SMOOTHING)
        out = out.withColumn(f"{f}_enc", F.coalesce(enc, F.col("_prior"))).drop(f"_{f}_key", "_pos", "_cnt")
    return out.drop("_prior")


def model_select(df: DataFrame, label: str = "label") -> DataFrame:
    counts = df.groupBy("upload_id").agg(F.count(label).alias("labelled"),
                                         F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("positives"))
    kind = (F.when((F.col("labelled") < MIN_LABELS) | (F.col("positives") == 0)
                   | (F.col("positives") == F.col("labelled")), F.lit("none"))
            .when(F.col("positives") < MIN_POSITIVES_FOR_LOGISTIC, F.lit("label_spreading"))
            .otherwise(F.lit("logistic_regression")))
    return counts.withColumn("model_kind", kind)


def design_matrix(features: DataFrame, cols: list[str] = REVIEWER_FEATURES) -> DataFrame:
    """``z``: standardised features (per upload, population sd) followed by a constant 1."""
    scaled = standard_scale(features, cols)
    z = F.array(*[F.col(f"{c}_scaled") for c in cols], F.lit(1.0))
    return scaled.select("upload_id", "row_index", "label", z.alias("z"))


_PARTIAL = StructType([StructField("upload_id", LongType()), StructField("g", ArrayType(DoubleType())),
                       StructField("h", ArrayType(DoubleType())), StructField("beta", ArrayType(DoubleType()))])


def _partial_sums(batches):
    """Per task and upload: weighted gradient and Hessian of the logistic loss, and the coefficients they belong to."""
    acc: dict[int, list] = {}
    for pdf in batches:
        for upload, grp in pdf.groupby("upload_id"):
            z = np.array(grp["z"].tolist(), dtype="float64")
            beta = np.array(grp["beta"].iloc[0], dtype="float64")
            y = grp["label"].to_numpy(dtype="float64")
            w = grp["w"].to_numpy(dtype="float64")
            eta = z @ beta
            s = 1.0 / (1.0 + np.exp(-eta))
            g = z.T @ (w * (s - y))
            h = (z * (w * s * (1.0 - s))[:, None]).T @ z
            if upload in acc:
                acc[upload][0] += g
                acc[upload][1] += h
            else:
                acc[upload] = [g, h, beta]
    if acc:
        yield pd.DataFrame({"upload_id": list(acc), "g": [v[0].tolist() for v in acc.values()],
                            "h": [v[1].ravel().tolist() for v in acc.values()],
                            "beta": [v[2].tolist() for v in acc.values()]})


def _newton_step(parts: pd.DataFrame) -> pd.DataFrame:
    """Add an upload's partial sums and solve its Newton step; the L2 penalty 1/2 |beta|^2 leaves the intercept free."""
    beta = np.array(parts["beta"].iloc[0], dtype="float64")
    pen = np.ones(beta.size)
    pen[-1] = 0.0
    g = np.sum(parts["g"].tolist(), axis=0) + pen * beta
    h = np.sum(parts["h"].tolist(), axis=0).reshape(beta.size, beta.size) + np.diag(pen)
    step = np.linalg.solve(h + 1e-12 * np.eye(beta.size), g)
    return pd.DataFrame({"upload_id": parts["upload_id"].iloc[:1], "beta": [(beta - step).tolist()], "change": [float(np.max(np.abs(step)))]})


def fit_logistic(rows: DataFrame, max_iter: int = 30, tol: float = 1e-9) -> DataFrame:
    """Class-balanced L2 logistic regression per upload on labelled ``(upload_id, z, label)`` rows.

    Returns ``(upload_id, beta)``; the objective is the weighted log loss plus
    half the squared norm of the coefficients (intercept excluded), with each
    row weighted ``m / (2 * class size)``.
    """
    ship_package(rows.sparkSession)
    labelled = rows.filter(F.col("label").isNotNull())
    sizes = labelled.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("label").alias("_pos"))
    weighted = labelled.join(sizes, "upload_id").withColumn(
        "w", F.col("_m") / (2.0 * F.when(F.col("label") == 1, F.col("_pos")).otherwise(F.col("_m") - F.col("_pos"))))
    weighted = cut_lineage(weighted.select("upload_id", "z", F.col("label").cast("double").alias("label"), "w"))
    dim = len(weighted.select("z").first()["z"]) if weighted.limit(1).count() else 1
    beta = cut_lineage(sizes.select("upload_id", F.array_repeat(F.lit(0.0), dim).alias("beta")))
    step_schema = "upload_id long, beta array<double>, change double"
    for _ in range(max_iter):
        parts = weighted.join(beta, "upload_id").mapInPandas(_partial_sums, _PARTIAL)
        new = cut_lineage(parts.groupBy("upload_id").applyInPandas(_newton_step, step_schema))
        beta = new.select("upload_id", "beta")
        change = new.agg(F.max("change")).first()[0]
        if change is None or change < tol:
            break
    else:
        warnings.warn(f"the reviewer model still moved by {change:.2g} after {max_iter} steps")
    return beta


def score_logistic(rows: DataFrame, beta: DataFrame) -> DataFrame:
    """Probability of label 1 for every row of the uploads with coefficients."""
    joined = rows.join(beta, "upload_id", "inner")
    eta = F.aggregate(F.zip_with("z", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return joined.select("upload_id", "row_index", (1.0 / (1.0 + F.exp(-eta))).alias("reviewer_proba"))


def save_model(encoded: DataFrame, upload_id: int, path: str, cols: list[str] = REVIEWER_FEATURES) -> None:
    """Fit logistic regression on one upload and save encoders, scaler and coefficients as Parquet tables."""
    train = encoded.filter(F.col("upload_id") == upload_id)
    vals = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    scaler = train.agg(F.array(*[F.struct(F.lit(c).alias("feature"), F.avg(v).alias("mean"),
                                          F.stddev_pop(v).alias("sd")) for c, v in vals.items()]).alias("s"))
    scaler = scaler.select(F.inline("s")).withColumn(
        "sd", F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")))
    labelled = train.filter(F.col("label").isNotNull())
    prior = labelled.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    encoders = None
    for f in ENCODED_FIELDS:
        e = labelled.groupBy(F.lower(F.col(f)).alias("value")).agg(
            ((F.sum("label") + SMOOTHING * prior) / (F.count(F.lit(1)) + SMOOTHING)).alias("enc")
        ).withColumn("field", F.lit(f))
        encoders = e if encoders is None else encoders.unionByName(e)
    rows = design_matrix(train, cols)
    beta = fit_logistic(rows).select("beta")
    scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    encoders.write.mode("overwrite").parquet(f"{path}/encoders")
    beta.withColumn("prior", F.lit(prior)).withColumn("trained_on", F.lit(upload_id).cast("long")) \
        .write.mode("overwrite").parquet(f"{path}/model")


def score_saved(features: DataFrame, path: str, cols: list[str] = REVIEWER_FEATURES) -> DataFrame:
    """Score entries with saved encoders, scaler and coefficients (no refitting)."""
    spark = features.sparkSession
    model = spark.read.parquet(f"{path}/model").first()
    encoders = spark.read.parquet(f"{path}/encoders")
    scaler = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{path}/scaler").collect()}
    out = features
    for f in ENCODED_FIELDS:
        e = encoders.filter(F.col("field") == f).select(F.col("value").alias(f"_{f}_v"), F.col("enc").alias(f"_{f}_e"))
        out = out.join(e, F.lower(F.col(f)) == F.col(f"_{f}_v"), "left").withColumn(
            f"{f}_enc", F.coalesce(F.col(f"_{f}_e"), F.lit(model.prior))).drop(f"_{f}_v", f"_{f}_e")
    z = [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - scaler[c][0]) / scaler[c][1] for c in cols]
    eta = sum((zi * float(b) for zi, b in zip(z, model.beta[:-1])), F.lit(float(model.beta[-1])))
    return out.select("upload_id", "row_index", (1.0 / (1.0 + F.exp(-eta))).alias("reviewer_proba"),
                      F.lit(model.trained_on).alias("model_upload_id"))

"""Density and distance detectors over per-upload feature vectors.

* ``standard_scale``: centre and divide by the population deviation per upload.
* ``seeded_sample``: a repeatable per-upload sample by key hash.
* ``local_outlier_factor``: LOF from exact neighbour lists (two join-and-aggregate steps).
* ``dbscan_noise``: density noise from each point's 4 nearest others: a point is
  core when its 5th nearest point (itself included) lies within ``eps``; a
  non-core point has fewer than 5 points within ``eps``, so its 4-neighbour
  list already holds all of them and tells whether a core point is near.
* ``robust_minmax``: scaling between the 1st and 99th percentiles.

Quantiles are exact and come from order statistics found with a distributed
sort; no upload is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourscope.operators.neighbors import exact_quantiles, features_array, knn
from hourscope.operators.ranking import leading_rows
from hourscope.session import settled

LOF_FEATURES = ["hours", "daily_total_hours", "daily_entry_count", "emp_z_score_daily", "dept_z_score_daily",
                "entry_z_score", "is_weekend", "weekly_total_hours", "monthly_total_hours", "task_rarity_score",
                "consecutive_overtime_days"]
FOREST_FEATURES = LOF_FEATURES[:9]
DBSCAN_FEATURES = ["hours", "daily_total_hours", "emp_z_score_daily", "is_weekend"]
MIN_POINTS = 5


def upload_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))


def standard_scale(df: DataFrame, cols: list[str], suffix: str = "_scaled") -> DataFrame:
    """(value − upload mean) / upload population sd, missing as 0, a zero sd replaced by 1."""
    vals = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    stats = df.groupBy("upload_id").agg(
        *[F.avg(v).alias(f"_m_{c}") for c, v in vals.items()],
        *[F.when(F.min(v) != F.max(v), F.stddev_pop(v)).alias(f"_s_{c}") for c, v in vals.items()])
    out = df.join(stats, "upload_id", "left")
    for c, v in vals.items():
        sd = F.when(F.col(f"_s_{c}").isNull() | (F.col(f"_s_{c}") == 0), F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        out = out.withColumn(f"{c}{suffix}", (v - F.col(f"_m_{c}")) / sd)
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def sample_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def seeded_sample(df: DataFrame, k: int = 20000, seed: int = 42) -> DataFrame:
    """min(k, n) rows per upload chosen by the smallest key hashes; ``sample_rank`` is the order.

    Counts of the leading bits of the hashes tell which rows can be among the
    first k, so hardly more than those are sorted.
    """
    df = leading_rows(df, ["upload_id"], F.shiftright(sample_hash(seed, "upload_id", "row_index"), 48), k)
    w = Window.partitionBy("upload_id").orderBy(sample_hash(seed, "upload_id", "row_index"), "row_index")
    return df.withColumn("sample_rank", F.row_number().over(w)).filter(F.col("sample_rank") <= k)


def robust_minmax(df: DataFrame, value: str, out: str) -> DataFrame:
    """Scale so the upload's 1st..99th percentiles map to 0..1, clipped; flat spans fall back to min..max, then 0."""
    finite = df.filter(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(F.col(value)) != float("inf")))
    q = exact_quantiles(finite, ["upload_id"], value, {"_p1": 0.01, "_p99": 0.99})
    mm = finite.groupBy("upload_id").agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    out_df = df.join(q, "upload_id", "left").join(mm, "upload_id", "left")
    use_pct = (F.col("_p99") - F.col("_p1")) >= 1e-9
    lo = F.when(use_pct, F.col("_p1")).otherwise(F.col("_mn"))
    hi = F.when(use_pct, F.col("_p99")).otherwise(F.col("_mx"))
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")) & ((hi - lo) >= 1e-9)
    scaled = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (v - lo) / (hi - lo)))
    return out_df.withColumn(out, F.when(ok, scaled).otherwise(F.lit(0.0))).drop("_p1", "_p99", "_mn", "_mx")


def points(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("upload_id", "row_index", features_array(cols).alias("x"))


def local_outlier_factor(features: DataFrame, cols: list[str] = LOF_FEATURES, k_max: int = 20) -> DataFrame:
    """LOF per entry with k = max(2, min(20, n − 1)); flag above the upload's 95th percentile."""
    pts = points(features, cols)
    sizes = upload_sizes(pts).withColumn("k", F.greatest(F.lit(2), F.least(F.lit(k_max), F.col("n") - 1)))
    edges = settled(lambda: knn(pts, k_max).join(sizes, "upload_id", "inner")
                    .filter((F.col("rank") <= F.col("k")) & (F.col("n") >= MIN_POINTS)))
    kdist = edges.filter(F.col("rank") == F.col("k")).select(
        "upload_id", F.col("row_index").alias("neighbor_row_index"), F.col("distance").alias("_kd"))
    reach = edges.join(kdist, ["upload_id", "neighbor_row_index"], "inner").withColumn(
        "_reach", F.greatest("_kd", "distance"))
    lrd = reach.groupBy("upload_id", "row_index").agg((1.0 / (F.avg("_reach") + 1e-10)).alias("lrd"))
    nlrd = lrd.select("upload_id", F.col("row_index").alias("neighbor_row_index"), F.col("lrd").alias("_nlrd"))
    lof = (edges.join(nlrd, ["upload_id", "neighbor_row_index"], "inner")
           .groupBy("upload_id", "row_index").agg(F.avg("_nlrd").alias("_mean_nlrd"))
           .join(lrd, ["upload_id", "row_index"], "inner")
           .select("upload_id", "row_index", (F.col("_mean_nlrd") / F.col("lrd")).alias("lof_raw")))
    p95 = exact_quantiles(lof, ["upload_id"], "lof_raw", {"_p95": 0.95})
    base = pts.select("upload_id", "row_index").join(lof, ["upload_id", "row_index"], "left") \
        .join(p95, "upload_id", "left")
    return base.select("upload_id", "row_index", F.coalesce("lof_raw", F.lit(0.0)).alias("lof_raw"),
                       F.coalesce(F.col("lof_raw") > F.col("_p95"), F.lit(False)).alias("lof_flag"))


def dbscan_noise(features: DataFrame, cols: list[str] = DBSCAN_FEATURES, min_eps: float = 0.3,
                 eps_quantile: float = 0.90) -> DataFrame:
    """Density noise over scaled features, eps = max(0.3, P90 of the 5th-point distance)."""
    scaled = standard_scale(features.select("upload_id", "row_index", *cols), cols)
    pts = points(scaled, [f"{c}_scaled" for c in cols])
    sizes = upload_sizes(pts)
    edges = settled(lambda: knn(pts, MIN_POINTS - 1))
    d5 = edges.filter(F.col("rank") == MIN_POINTS - 1).select("upload_id", "row_index", F.col("distance").alias("d5"))
    eps = exact_quantiles(d5, ["upload_id"], "d5", {"_q": eps_quantile}).select(
        "upload_id", F.greatest(F.lit(min_eps), F.col("_q")).alias("eps"))
    return _noise_from_edges(pts, sizes, edges, d5, eps)


def _noise_from_edges(pts: DataFrame, sizes: DataFrame, edges: DataFrame, d5: DataFrame, eps: DataFrame) -> DataFrame:
    core = d5.join(eps, "upload_id", "inner").select(
        "upload_id", "row_index", (F.col("d5") <= F.col("eps")).alias("core"))
    ncore = core.select("upload_id", F.col("row_index").alias("neighbor_row_index"), F.col("core").alias("_ncore"))
    near_core = (edges.join(eps, "upload_id", "inner").filter(F.col("distance") <= F.col("eps"))
                 .join(ncore, ["upload_id", "neighbor_row_index"], "inner")
                 .groupBy("upload_id", "row_index").agg(F.bool_or("_ncore").alias("_near")))
    out = (pts.select("upload_id", "row_index").join(sizes, "upload_id", "left").join(eps, "upload_id", "left")
           .join(core, ["upload_id", "row_index"], "left").join(near_core, ["upload_id", "row_index"], "left"))
    noise = (F.col("n") >= MIN_POINTS) & ~F.coalesce(F.col("core"), F.lit(False)) \
        & ~F.coalesce(F.col("_near"), F.lit(False))
    return out.select("upload_id", "row_index", "eps", noise.cast("int").alias("dbscan_noise"))


def dbscan_projected_noise(features: DataFrame, cols: list[str] = DBSCAN_FEATURES, sample_size: int = 20000,
                           eps: float = 0.5, seed: int = 42) -> DataFrame:
    """Density noise fitted on a seeded sample and projected onto every entry.

    Sample noise uses a fixed ``eps``.  Every entry is then noise if its
    distance to the nearest non-noise sample point exceeds
    ``max(0.75, P95 of that distance over the sample)``.  With fewer than 5
    non-noise sample points the distance to the sample centroid is used, and
    an entry is noise from its upload's 95th percentile up.
    """
    scaled = standard_scale(features.select("upload_id", "row_index", *cols), cols)
    pts = points(scaled, [f"{c}_scaled" for c in cols])
    sample = seeded_sample(pts, sample_size, seed).drop("sample_rank")
    s_sizes = upload_sizes(sample)
    s_edges = settled(lambda: knn(sample, MIN_POINTS - 1))
    s_d5 = s_edges.filter(F.col("rank") == MIN_POINTS - 1).select("upload_id", "row_index", F.col("distance").alias("d5"))
    s_eps = s_sizes.select("upload_id", F.lit(float(eps)).alias("eps"))
    s_noise = _noise_from_edges(sample, s_sizes, s_edges, s_d5, s_eps)
    clean = sample.join(s_noise.filter(F.col("dbscan_noise") == 0).select("upload_id", "row_index"),
                        ["upload_id", "row_index"], "left_semi")
    clean_n = upload_sizes(clean).withColumnRenamed("n", "_clean")
    marked = pts.join(clean.select("upload_id", "row_index", F.lit(True).alias("_clean")), ["upload_id", "row_index"], "left")
    marked = marked.withColumn("known", F.coalesce("_clean", F.lit(False)))
    nearest = knn(marked, 1, exclude_self=False).select("upload_id", "row_index", F.col("distance").alias("_dist"))
    in_sample = s_noise.select("upload_id", "row_index", F.col("dbscan_noise").alias("_snoise"))
    cut = exact_quantiles(nearest.join(in_sample, ["upload_id", "row_index"], "left_semi"), ["upload_id"], "_dist",
                          {"_p95": 0.95}).select("upload_id", F.greatest(F.lit(0.75), F.col("_p95")).alias("_cut"))
    # Centroid fallback for uploads with under 5 non-noise sample points.
    dim = len(cols)
    cent = sample.groupBy("upload_id").agg(*[F.avg(F.get(F.col("x"), i)).alias(f"_c{i}") for i in range(dim)])
    with_c = pts.join(cent, "upload_id", "inner").withColumn(
        "_cd", F.sqrt(sum(((F.get(F.col("x"), i) - F.col(f"_c{i}")) ** 2 for i in range(dim)), F.lit(0.0))))
    c_cut = exact_quantiles(with_c, ["upload_id"], "_cd", {"_cq": 0.95})
    out = (with_c.join(clean_n, "upload_id", "left").join(c_cut, "upload_id", "left").join(cut, "upload_id", "left")
           .join(nearest, ["upload_id", "row_index"], "left").join(in_sample, ["upload_id", "row_index"], "left"))
    few = F.coalesce(F.col("_clean"), F.lit(0)) < MIN_POINTS
    projected = F.coalesce(F.col("_dist") > F.col("_cut"), F.lit(False))
    noise = F.when(few, F.col("_cd") >= F.col("_cq")).otherwise(
        (F.coalesce(F.col("_snoise"), F.lit(0)) == 1) | projected)
    return out.select("upload_id", "row_index", noise.cast("int").alias("dbscan_noise"),
                      F.col("_snoise").isNotNull().alias("in_sample"))

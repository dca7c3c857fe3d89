"""Per-link models: speed-density regression, profile clustering and speed anomaly detection."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from roadtick.functions.readings import (
    is_stationary,
    fraction_where,
    weighted_mean_speed,
)
from roadtick.operators.roads import minute_speeds, join_roads, select_valid_stats
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.percentiles import with_median
from roadtick.workspace import materialise

PROFILE_FEATURES = ["speed_ratio", "standing_share", "crowded_share"]

# Jam density is only meaningful for slopes below this threshold.
_FLAT_SLOPE = -1e-6

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def fit_speed_density(
    stats: DataFrame, links: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Fit a least-squares regression of speed on density for each road (Greenshields' model).

    Density is in vehicles per lane kilometre. Roads with a constant count or speed are excluded.
    """
    # Density is proportional to the count, so fit on counts and join the road data afterwards.
    fits_df = (
        select_valid_stats(stats)
        .groupBy("link")
        .agg(
            count("*").alias("samples"),
            regr_intercept("vspeed", "vcount").alias("free_speed"),
            regr_slope("vspeed", "vcount").alias("slope_per_vehicle"),
            (F.min("vcount") < F.max("vcount")).alias("count_varies"),
            (F.min("vspeed") < F.max("vspeed")).alias("speed_varies"),
        )
        .filter(
            (col("samples") >= min_samples) & col("count_varies") & col("speed_varies")
        )
    )
    slope = col("slope_per_vehicle") * col("length_m") * col("lanes") / 1000
    return join_roads(fits_df, links, "length_m", "lanes").select(
        "link",
        "samples",
        "free_speed",
        slope.alias("slope"),
        when(slope < _FLAT_SLOPE, -col("free_speed") / slope).alias("jam_density"),
    )


def link_profiles(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Return each road's mean-to-free-flow speed ratio and stationary and crowded sample shares."""
    summaries_df = (
        select_valid_stats(stats)
        .groupBy("link")
        .agg(
            weighted_mean_speed().alias("mean_speed"),
            fraction_where(is_stationary("vspeed")).alias("standing_share"),
            fraction_where(col("vcount") > 1).alias("crowded_share"),
        )
    )
    speed_ratio = least(col("mean_speed") / col("free_flow_speed"), lit(1.0))
    roads_df = join_roads(summaries_df, links, "free_flow_speed")
    return roads_df.withColumn("speed_ratio", speed_ratio).select(
        "link", *PROFILE_FEATURES
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each road's k-means ``cluster``. The features are fractions, so they need no scaling."""
    profiles = materialise(profiles, "link-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = VectorAssembler(
        inputCols=PROFILE_FEATURES, outputCol="features"
    ).transform(profiles)
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def speed_anomalies(
    stats: DataFrame,
    threshold: float = 3.5,
    min_minutes: int = 10,
    min_spread: float = 0.5,
) -> DataFrame:
    """Return the minutes in which a link's speed is an outlier by robust (median/MAD) z-score."""
    speeds_df = materialise(minute_speeds(stats), "minute-speeds")
    eligible_links_df = (
        speeds_df.groupBy("link").count().filter(col("count") >= min_minutes)
    )

    residual = col("mean_speed") - col("usual_speed")
    eligible_speeds_df = join_lookup(speeds_df, eligible_links_df, "link", "left_semi")
    baseline_df = with_median(eligible_speeds_df, ["link"], "mean_speed", "usual_speed")
    baseline_df = baseline_df.withColumn("deviation", F.abs(residual))
    spread = greatest(_MAD_TO_SIGMA * col("usual_deviation"), lit(min_spread))
    return (
        with_median(baseline_df, ["link"], "deviation", "usual_deviation")
        .withColumn("spread", spread)
        .withColumn("score", residual / col("spread"))
        .filter(F.abs("score") > threshold)
        .drop("deviation", "usual_deviation")
    )

"""Validate raw user requests and answer them as a batch, with one scan of each store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from roadtick.functions.clock import add_seconds, parse_bound, window_index
from roadtick.operators import questions
from roadtick.operators.fixes import MAX_GAP_SECONDS, is_valid_fix
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranges import PeriodTileIndex
from roadtick.workspace import materialise

# Maps the user's choice to a question name.
CHOICES = {"1": "fewest", "2": "fastest", "3": "longest"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``start_time``, ``end_time`` and ``question``; invalid values become null."""
    question = coalesce(
        *(when(col("choice") == choice, name) for choice, name in CHOICES.items())
    )
    return requests.select(
        "request_id",
        parse_bound("start_text").alias("start_time"),
        parse_bound("end_text").alias("end_time"),
        question.alias("question"),
    )


def answer_requests(
    requests: DataFrame, stats: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per request and top-ranked link, or one status row if there is no answer.

    ``status`` is the first match among ``bad_period``, ``bad_choice``, ``no_data`` and
    ``answered``.
    """
    parsed = parse_requests(requests)
    candidates = materialise(
        _build_candidates(parsed.dropna(), stats, positions), "candidates"
    )
    answered = questions.select_top_candidates(candidates, ["request_id"]).select(
        "request_id", lit("answered").alias("status"), "link", "metric"
    )

    status = (
        when(isnull("start_time") | isnull("end_time"), "bad_period")
        .when(isnull("question"), "bad_choice")
        .otherwise("no_data")
    )
    unanswered = parsed.join(
        candidates.select("request_id").distinct(), "request_id", "left_anti"
    )
    return answered.unionByName(
        unanswered.select("request_id", status.alias("status")),
        allowMissingColumns=True,
    )


def _build_candidates(
    valid_requests: DataFrame, stats: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute the ranking metric per request and link from the store its question requires."""
    period_index = PeriodTileIndex(valid_requests)
    question = col("question")
    stats_aggs = questions.stats_extreme_aggregates()
    extremes = period_index.aggregate(
        stats, ["link"], stats_aggs, stats_aggs, only=question != "longest"
    )
    metric = when(question == "fewest", col("vcount")).otherwise(col("vspeed"))
    stats_candidates = extremes.withColumn("metric", metric)

    extents = period_index.aggregate(
        positions,
        ["link"],
        questions.position_extreme_aggregates(),
        questions.position_extreme_aggregates("min_position", "max_position"),
        only=question == "longest",
    )
    position_candidates = questions.with_distance(extents).withColumnRenamed(
        "distance", "metric"
    )

    candidates = stats_candidates.unionByName(
        position_candidates, allowMissingColumns=True
    )
    return candidates.select("request_id", "question", "link", "metric").dropna(
        subset="metric"
    )


def compute_period_extremes(
    requests: DataFrame, stats: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute row counts and the count, speed and distance extremes per valid request period."""
    periods = parse_requests(requests).drop("question").dropna()
    period_index = PeriodTileIndex(periods)
    partial_count = count("*").alias("row_count")
    merged_count = F.sum("row_count").alias("row_count")

    stats_aggs = questions.stats_extreme_aggregates()
    stats_summary = period_index.aggregate(
        stats, [], [partial_count, *stats_aggs], [merged_count, *stats_aggs]
    )
    stats_summary = stats_summary.toDF(
        "request_id", "stat_rows", "min_vcount", "max_vspeed"
    )

    extents = period_index.aggregate(
        positions,
        ["link"],
        [partial_count, *questions.position_extreme_aggregates()],
        [
            merged_count,
            *questions.position_extreme_aggregates("min_position", "max_position"),
        ],
    )
    position_summary = (
        questions.with_distance(extents)
        .groupBy("request_id")
        .agg(
            F.sum("row_count").alias("event_rows"),
            F.max("distance").alias("max_distance"),
        )
    )

    return (
        periods.join(stats_summary, "request_id", "left")
        .join(position_summary, "request_id", "left")
        .fillna({"stat_rows": 0, "event_rows": 0})
        .select(
            *periods.columns,
            "stat_rows",
            "event_rows",
            "min_vcount",
            "max_vspeed",
            "max_distance"
        )
    )


def get_positions_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each vehicle's latest fix in the minute up to each request's end time, if valid."""
    lookback_start = add_seconds("as_of", -MAX_GAP_SECONDS)
    time_buckets = array(
        window_index(lookback_start, MAX_GAP_SECONDS),
        window_index("as_of", MAX_GAP_SECONDS),
    )
    request_buckets = (
        requests.select("request_id", parse_bound("end_text").alias("as_of"))
        .dropna()
        .withColumn("slot", explode(time_buckets))
    )
    fixes = history.filter(is_valid_fix()).withColumn(
        "slot", window_index("time", MAX_GAP_SECONDS)
    )

    # Select the latest fix, breaking ties by the lowest record_id.
    sort_key = struct(-unix_micros("time"), "record_id")
    return (
        join_lookup(fixes, request_buckets, "slot")
        .filter(col("time").between(lookback_start, col("as_of")))
        .groupBy("request_id", "name", "as_of")
        .agg(min_by(struct("time", "link", "position", "speed"), sort_key).alias("fix"))
        .select("request_id", "name", "as_of", "fix.*")
    )

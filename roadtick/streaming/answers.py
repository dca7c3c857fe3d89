"""Hourly answers to the three traffic questions, updated incrementally as events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, TimestampType

from roadtick.functions.clock import FIVE_MINUTES, HOUR, window_start
from roadtick.operators.messages import decode_events
from roadtick.operators.questions import (
    answer_questions_per_window,
    summarise_by_time_and_link,
    merged_extreme_aggregates,
)
from roadtick.schemas import LINK_STATS_KEY, build_schema
from roadtick.sources.stores import GroupedTable, KeyedTable
from roadtick.streaming.runner import Flow, StreamJob
from roadtick.toolkit.joins import join_lookup

_ANSWERS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    question=StringType(),
    link=StringType(),
    metric=DoubleType(),
)


def live_answers(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains a table of the top-ranked links for each hour.

    A late event can lower a link's rank, so a running maximum is not sufficient. Instead each batch
    upserts its per-timestamp summaries, recomputes the extremes for the affected five-minute
    windows and links, and uses those to recompute the answers for the affected hours.
    """
    spark = messages.sparkSession
    summaries = summarise_by_time_and_link(decode_events(messages))
    summary_table, extremes_table = (
        KeyedTable(
            spark,
            f"{folder}/{name}",
            summaries.schema,
            LINK_STATS_KEY,
            "time",
            hourly=True,
        )
        for name in ("instants", "extremes")
    )
    answers_table = GroupedTable(
        spark, f"{folder}/answers", _ANSWERS_SCHEMA, ["hour_start"], "hour_start"
    )

    def upsert_batch(batch: DataFrame, label: str) -> bool:
        written = summary_table.upsert(batch, label)
        affected_keys = (
            _assign_windows(summary_table.read_written(label))
            .select(*LINK_STATS_KEY)
            .distinct()
        )
        candidate_rows = _assign_windows(summary_table.read_touched_hours(label))
        affected_rows = join_lookup(
            candidate_rows, affected_keys, LINK_STATS_KEY, "left_semi"
        )
        extremes_table.upsert(
            affected_rows.groupBy(*LINK_STATS_KEY).agg(*merged_extreme_aggregates()),
            label,
        )
        extremes = extremes_table.read_touched_hours(label)
        answers_table.upsert(
            answer_questions_per_window(extremes, HOUR, "hour_start"), label
        )
        return written

    flow = Flow(
        "instants",
        summaries,
        upsert_batch,
        [summary_table, extremes_table, answers_table],
    )
    return StreamJob([flow], f"{folder}/checkpoint", answers_table.read)


def _assign_windows(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("time", window_start("time", FIVE_MINUTES))

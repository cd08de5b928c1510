"""Sessionize station readings and measure the outages between sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.functions.clock import time_bucket_index
from roadsense.primitives.frames import aggregate

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 300

_STATION_WINDOW_SPEC = "PARTITION BY vds_id ORDER BY first_ts"


def build_partial_sessions(samples: DataFrame) -> DataFrame:
    """Aggregate already deduplicated (``vds_id``, ``ts``) pairs into one partial session per station and time bucket.

    A bucket is too short to contain a session gap. This limits the input of the downstream window function to
    288 rows per station per day, regardless of sample volume.
    """
    return _aggregate_spans(
        samples,
        time_bucket_index("ts", SESSION_GAP_SECONDS),
        "min(ts)",
        "max(ts)",
        "count(*)",
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are within the session gap. Input sessions must not share samples.

    The output can be merged again, so independently computed sessions can be combined later.
    """
    previous_end_expr = f"max(last_ts) OVER ({_STATION_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = partial_sessions.selectExpr(
        "*",
        f"first_ts - {previous_end_expr} > INTERVAL '{SESSION_GAP_SECONDS}' SECOND AS breaks",
    )
    with_session_id = flagged.selectExpr(
        "*", f"count_if(breaks) OVER ({_STATION_WINDOW_SPEC}) AS session"
    )
    return _aggregate_spans(
        with_session_id, "session", "min(first_ts)", "max(last_ts)", "sum(sample_count)"
    )


def with_outages(sessions: DataFrame) -> DataFrame:
    """Add ``outage_seconds``, the number of whole seconds since the station's previous session ended."""
    return sessions.selectExpr(
        "*",
        f"CAST(first_ts - lag(last_ts) OVER ({_STATION_WINDOW_SPEC}) AS BIGINT) AS outage_seconds",
    )


def _aggregate_spans(
    df: DataFrame, group_expr: str, start_expr: str, end_expr: str, count_expr: str
) -> DataFrame:
    agg_exprs = (
        f"{start_expr} AS first_ts",
        f"{end_expr} AS last_ts",
        f"{count_expr} AS sample_count",
    )
    return aggregate(df, ["vds_id", f"{group_expr} AS part"], *agg_exprs).drop("part")

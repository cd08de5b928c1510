"""Identify stored traffic aggregates that are invalidated by registry changes.

A new version, even if backdated, is effective until the station's next version. Aggregates in that date range
change only if it differs from the previously effective version: lane count affects five-minute rollups, and
segment length affects vehicle miles. A withdrawn version's values are no longer available, so its entire
effective date range is treated as changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.operators.daily import versioned_vmt
from roadsense.primitives.joins import skew_safe_join

_STATION_WINDOW = "OVER (PARTITION BY id ORDER BY version)"


def find_changed_spans(versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return each station's date ranges [``since``, ``until``) where ``lanes_changed`` or ``length_changed``.

    Args:
        new_versions: the ``id`` and ``version`` of rows in ``versions`` not yet reflected in the aggregates.
    """
    histories = versions.join(new_versions.select("id"), "id", "left_semi")
    flagged = histories.join(
        new_versions.selectExpr("id", "version", "true AS is_new"),
        ["id", "version"],
        "left",
    )
    compared = flagged.selectExpr(
        "*",
        f"last(IF(is_new, NULL, struct(lanes, segment_length))) IGNORE NULLS {_STATION_WINDOW} AS old",
        f"lead(version) {_STATION_WINDOW} AS until",
    )
    spans = compared.filter("is_new").selectExpr(
        "id AS vds_id",
        "version AS since",
        "until",
        "NOT lanes <=> old.lanes AS lanes_changed",
        "NOT segment_length <=> old.segment_length AS length_changed",
    )
    return spans.filter("lanes_changed OR length_changed")


def find_withdrawn_spans(
    known_versions: DataFrame, withdrawn_versions: DataFrame
) -> DataFrame:
    """Return the range from each withdrawn version to the next known one, in the ``find_changed_spans`` schema."""
    remaining = known_versions.join(
        withdrawn_versions.select("id"), "id", "left_semi"
    ).selectExpr("id", "version", "version AS stored")
    version_dates = remaining.unionByName(withdrawn_versions, allowMissingColumns=True)
    spans = version_dates.selectExpr(
        "*", "min(stored) OVER (PARTITION BY id ORDER BY version DESC) AS until"
    )
    change_flags = ("true AS lanes_changed", "true AS length_changed")
    return spans.filter("stored IS NULL").selectExpr(
        "id AS vds_id", "version AS since", "until", *change_flags
    )


def filter_within_spans(facts: DataFrame, spans: DataFrame, time_col: str) -> DataFrame:
    """Return the fact rows whose ``time_col`` falls within one of their station's spans."""
    range_condition = (
        f"since <= date({time_col}) AND (until IS NULL OR date({time_col}) < until)"
    )
    return skew_safe_join(
        facts,
        spans.select("vds_id", "since", "until"),
        ["vds_id"],
        "left_semi",
        where=range_condition,
    )


def compute_vmt_corrections(
    existing_vmt: DataFrame,
    daily: DataFrame,
    versions: DataFrame,
    links: DataFrame,
    spans: DataFrame,
    type_changes: DataFrame,
) -> DataFrame:
    """Return ``versioned_vmt`` corrections with a ``vmt_action`` of ``inserted``, ``restated`` or ``deleted``.

    Daily counts are re-aggregated only for stations whose segment length changed or that are in ``type_changes``.
    """
    join_keys = ["vds_id", "obs_year"]
    length_changes = spans.filter("length_changed")
    station_ids = (
        length_changes.select("vds_id").union(type_changes.select("vds_id")).distinct()
    )
    counts = skew_safe_join(daily, station_ids, ["vds_id"], "left_semi")
    histories = versions.join(station_ids.toDF("id"), "id", "left_semi")
    affected = filter_within_spans(counts, length_changes, "obs_day")
    stale_keys = affected.selectExpr(
        "vds_id", "year(obs_day) AS obs_year", "true AS outdated"
    )
    existing_keys = existing_vmt.join(station_ids, "vds_id", "left_semi").selectExpr(
        *join_keys, "true AS known"
    )
    compared = (
        versioned_vmt(counts, histories, links)
        .join(existing_keys, join_keys, "full")
        .join(stale_keys.distinct(), join_keys, "left")
    )
    action_expr = """
        CASE WHEN known IS NULL THEN 'inserted'
             WHEN row_count IS NULL THEN 'deleted'
             WHEN outdated THEN 'restated' END AS vmt_action"""
    return compared.selectExpr(*existing_vmt.columns, action_expr).filter(
        "vmt_action IS NOT NULL"
    )

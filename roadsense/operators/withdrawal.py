"""Detect snapshots that were loaded in error and compute the impact of withdrawing them.

A station is retired when it is missing from its district's next snapshot, so a truncated file, or a few stations
with another district's dates, can retire most of a district. Deduplication keeps the first row for each date, so a
reload cannot correct a version until the incorrect one is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsense.operators.history import (
    build_district_calendar,
    compute_service_spans,
    with_district,
)
from roadsense.primitives.frames import aggregate
from roadsense.primitives.joins import skew_safe_join

PARTIAL_THRESHOLD_PERCENT = 50
LOOK_BACK_DAYS = 365


def find_partial_snapshots(
    versions: DataFrame,
    links: DataFrame,
    threshold_percent: int = PARTIAL_THRESHOLD_PERCENT,
    lookback_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return each ``district`` and ``version`` whose ``listed`` count is below ``threshold_percent`` of ``usual``.

    ``usual`` is the district's rolling maximum over ``lookback_days``, so consecutive partial snapshots do not lower
    the baseline and a growing district is never flagged. A district that really shrank this much is also flagged.
    """
    window_clause = f"OVER (PARTITION BY district ORDER BY unix_date(version) RANGE {lookback_days:d} PRECEDING)"
    sizes = build_district_calendar(versions, links).selectExpr(
        "district", "version", "listed"
    )
    return sizes.selectExpr("*", f"max(listed) {window_clause} AS usual").filter(
        f"100 * listed < {threshold_percent:d} * usual"
    )


def get_snapshot_versions(
    snapshots: DataFrame, versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the ``id`` and ``version`` of history rows that match ``snapshots`` on ``district`` and ``version``."""
    join_keys = ["district", "version"]
    district_versions = with_district(versions.select("id", "version"), links)
    return skew_safe_join(
        district_versions,
        snapshots.select(*join_keys),
        join_keys,
        "left_semi",
        spread_by=["id"],
    ).select("id", "version")


def compute_withdrawal_effects(
    old_versions: DataFrame,
    new_versions: DataFrame,
    links: DataFrame,
    withdrawn: DataFrame,
) -> DataFrame:
    """Return stations that have ``withdrawn`` versions or whose retirement date differs between the two histories.

    ``effect`` is ``unlisted`` if no history remains, ``reinstated`` or ``retired`` if the service status changes,
    ``redated`` if only the retirement date changes, and ``none`` otherwise.
    """
    old_spans = compute_service_spans(old_versions, links).selectExpr(
        "id", "district", "retired AS old_retired"
    )
    new_spans = compute_service_spans(new_versions, links).select(
        "id", "last_listed", "retired"
    )
    withdrawn_counts = aggregate(withdrawn, ["id"], "count(*) AS lost")
    effect_expr = """
        CASE WHEN last_listed IS NULL THEN 'unlisted'
             WHEN retired <=> old_retired THEN 'none'
             WHEN retired IS NULL THEN 'reinstated'
             WHEN old_retired IS NULL THEN 'retired'
             ELSE 'redated' END AS effect"""
    compared = old_spans.join(new_spans, "id", "left").join(
        withdrawn_counts, "id", "left"
    )
    effects = compared.selectExpr(
        "* EXCEPT (lost)", "coalesce(lost, 0) AS withdrawn_versions", effect_expr
    )
    return effects.filter("withdrawn_versions > 0 OR effect != 'none'")

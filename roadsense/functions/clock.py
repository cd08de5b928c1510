"""Wall-clock arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` use the session time zone and shift timestamps that fall in a
daylight-saving gap. Indexing time buckets from a fixed origin gives the same result in every session, and
the next bucket is always the current index plus one.
"""

from __future__ import annotations

SECONDS_PER_HOUR = 3600

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def time_bucket_index(ts: str, bucket_seconds: int = SECONDS_PER_HOUR) -> str:
    """Return the index of the time bucket that contains ``ts``."""
    return f"(CAST({ts} - {_ORIGIN} AS BIGINT) DIV {bucket_seconds})"


def time_bucket_start(bucket_index: str, bucket_seconds: int = SECONDS_PER_HOUR) -> str:
    """Return the start timestamp of the given time bucket."""
    return f"({_ORIGIN} + INTERVAL '{bucket_seconds}' SECOND * ({bucket_index}))"


def latest_count(ts: str, count: str) -> str:
    """Return an aggregate expression for the maximum ``count`` at the latest ``ts``. Counts must be in [0, 10^17).

    Both values are packed into one decimal so Spark can use hash aggregation. A struct would force it to sort all rows.
    """
    epoch_micros = (
        f"({ts} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )
    return f"bigint(pmod(max(CAST({epoch_micros} AS DECIMAL(19)) * {10**17}BD + {count}), {10**17}BD))"


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"


def extract_date_from_path(path: str) -> str:
    """Parse the first ``YYYY_MM_DD`` in a path, including directory names; return null if it is not a valid date."""
    date_str = f"regexp_extract({path}, '[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}', 0)"
    # Spark would accept the invalid year 0000, so leave its underscores in place to make the cast fail.
    return (
        f"try_cast(regexp_replace({date_str}, '^(?!0000)(.+)_(.+)_', '$1-$2-') AS DATE)"
    )

"""The station registry as a named tuple of DataFrames."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

# Table names in storage, in the same order as the Registry fields.
REGISTRY_TABLES = ("stations", "station_versions", "station_links", "geom_points")


class Registry(NamedTuple):
    """All stations ever loaded, with their version history, links and point geometries.

    Keys are unique within each table, but referential integrity between tables is not guaranteed.

    Attributes:
        stations: one row per ``id``, with the most recently loaded name and position.
        versions: lanes and length per ``id`` and snapshot date. A version is valid until the station's next one.
        links: district, freeway, type and point ids per ``vds_id``. Null means no link.
        points: one geometry per ``gid`` and ``srid``.
    """

    stations: DataFrame
    versions: DataFrame
    links: DataFrame
    points: DataFrame

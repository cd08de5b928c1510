"""Read access to tables by name."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsense.registry import REGISTRY_TABLES, Registry
from roadsense.schemas import TABLES
from roadsense.sources.filesystem import Folder, escape_globs


class TableSource(ABC):
    """Base class for sources that provide the tables in ``schemas.TABLES`` by name."""

    spark: SparkSession

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read the named tables and return them in the order given."""
        return [self.read(name) for name in names]

    def registry(self) -> Registry:
        return Registry(*self.read_all(*REGISTRY_TABLES))


class Dataset(TableSource):
    """A read-only directory that stores each table as a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).holds(f"{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            escape_globs(self.path(name))
        )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")

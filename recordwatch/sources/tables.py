"""Input tables: declared schemas and a lazy, named set of DataFrames.

Every job reads its inputs through a :class:`TableSet`, so the same code runs over a
folder of Parquet files, over tables of the session catalog, or over DataFrames that a
caller (or a test) builds in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the tables this package reads, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "results": (
        "id BIGINT, pos INT, best INT, average INT, competition_id STRING, event_id STRING, "
        "round_type_id STRING, format_id STRING, value1 INT, value2 INT, value3 INT, value4 INT, "
        "value5 INT, person_id STRING, person_name STRING, country_id STRING, "
        "regional_single_record STRING, regional_average_record STRING"
    ),
    "competitions": (
        "id STRING, name STRING, city_name STRING, country_id STRING, start_date DATE, "
        "end_date DATE, results_posted_at TIMESTAMP_NTZ"
    ),
    "competition_events": "competition_id STRING, event_id STRING, fee_lowest_denomination INT",
    "competition_venues": "id BIGINT, competition_id STRING, venue_name STRING, timezone_id STRING",
    "venue_rooms": "id BIGINT, competition_venue_id BIGINT, name STRING",
    "schedule_activities": (
        "venue_room_id BIGINT, activity_code STRING, name STRING, start_time TIMESTAMP_NTZ, "
        "end_time TIMESTAMP_NTZ"
    ),
    "concise_single_results": (
        "id BIGINT, best INT, value_and_id BIGINT, person_id STRING, event_id STRING, "
        "country_id STRING, continent_id STRING, year INT, month INT, day INT"
    ),
    "concise_average_results": (
        "id BIGINT, average INT, value_and_id BIGINT, person_id STRING, event_id STRING, "
        "country_id STRING, continent_id STRING, year INT, month INT, day INT"
    ),
    "countries": "id STRING, name STRING, continent_id STRING",
    "disciplines": "id STRING, name STRING, rank INT, format STRING",
    "round_types": "id STRING, rank INT, name STRING, final BOOLEAN",
}


def schema_of(name: str) -> StructType:
    """The declared StructType of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order, cast to declared types.

    Results keep the column that they are partitioned by, if any.
    """
    kept = [YEAR_PARTITION] if name == "results" and YEAR_PARTITION in df.columns else []
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields], *kept)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schema_of(name))


# A stored copy of results may be partitioned by the year in the competition id, so that scans
# skip the years they do not need.
YEAR_PARTITION = "competition_year"


class TableSet:
    """Named input DataFrames, resolved lazily and cached per name.

    ``loader`` maps a table name to a DataFrame; :meth:`with_tables` replaces some tables
    (for example a streaming micro-batch or a repaired results table) and keeps the rest.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> TableSet:
        """Tables stored as ``<path>/<name>.parquet``."""
        base = path.rstrip("/")

        def load(name: str) -> DataFrame:
            # The declared schema spares Spark from inferring it from the file footers.
            return spark.read.schema(schema_of(name)).parquet(f"{base}/{name}.parquet")

        return cls(spark, load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> TableSet:
        """Tables of the session catalog, optionally inside ``database``."""

        def load(name: str) -> DataFrame:
            full = f"{database}.{name}" if database else name
            return conform(spark.read.table(full), name)

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> TableSet:
        """Tables given as DataFrames; missing ones are empty with the declared schema."""
        known = dict(frames)

        def load(name: str) -> DataFrame:
            if name in known:
                return conform(known[name], name)
            return empty_table(spark, name)

        return cls(spark, load)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> TableSet:
        """A copy of this set in which the named tables are replaced."""
        parent = self
        replaced = {k: conform(v, k) for k, v in frames.items()}

        def load(name: str) -> DataFrame:
            return replaced[name] if name in replaced else parent[name]

        return TableSet(self.spark, load)

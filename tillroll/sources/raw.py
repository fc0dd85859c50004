"""Readers for the raw retail sources.

``RawSources`` hands out the six raw tables as lazy DataFrames with declared schemas. Sources are
read from a folder of Parquet tables (one ``<name>.parquet`` per source) by default; the two
database tables can instead be read over JDBC in parallel ranges of their ordinal, and any source
can be replaced by a DataFrame (for example the output of a document or API reader).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import RAW_SCHEMAS


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with the source's declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ordinal_bounds(spark: SparkSession, url: str, table: str, ordinal: str,
                   properties: Mapping[str, str]) -> tuple[int, int]:
    """Lowest and highest ordinal of a database table, asked of the database itself."""
    query = f"(SELECT MIN({ordinal}) AS lo, MAX({ordinal}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo or 0), int(hi or 0))


def read_database_table(spark: SparkSession, url: str, table: str, ordinal: str,
                        num_partitions: int, properties: Mapping[str, str] | None = None,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """Reads a whole database table in ``num_partitions`` parallel ranges of its ordinal.

    Each task asks the database for one ordinal range, so the read scales with the partitions
    and no single connection streams the whole table. The declared schema's names are selected
    and cast, so nothing depends on the driver's type mapping.
    """
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else ordinal_bounds(spark, url, table, ordinal, props)
    df = spark.read.jdbc(url, table, column=ordinal, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=props)
    schema = RAW_SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class RawSources:
    """The six raw sources as lazy DataFrames.

    ``folder`` holds one Parquet table per source; ``overrides`` replaces any source by a given
    DataFrame (it must carry the declared columns).
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise ValueError(f"no location or frame given for source {name!r}")
        return read_parquet_table(self.spark, self.folder, name)

    @property
    def legacy_users(self) -> DataFrame:
        return self.table("legacy_users")

    @property
    def card_pages(self) -> DataFrame:
        return self.table("card_pages")

    @property
    def store_responses(self) -> DataFrame:
        return self.table("store_responses")

    @property
    def product_sheet(self) -> DataFrame:
        return self.table("product_sheet")

    @property
    def order_times(self) -> DataFrame:
        return self.table("order_times")

    @property
    def order_rows(self) -> DataFrame:
        return self.table("order_rows")

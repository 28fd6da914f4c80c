"""Reading the estate's stored tables.

Tables live as Parquet under one base folder, one ``<name>.parquet`` per
table. Reads stay lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from orchard.session import use_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load one stored table; zone-less timestamps become UTC timestamps."""
    use_utc(spark)
    df = spark.read.parquet(table_path(base, name))
    return with_utc_timestamps(df)


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def table_schema(spark: SparkSession, base: str, name: str) -> StructType:
    """The stored schema, used to declare stream sources up front."""
    return spark.read.parquet(table_path(base, name)).schema

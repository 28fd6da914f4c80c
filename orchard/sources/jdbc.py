"""Relational sources and sinks through JDBC.

Partitioned extracts turn one query into many parallel range or value
predicates; exports can truncate instead of dropping so the target table's
definition (types, indexes, grants) survives a reload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A table, or text starting with SELECT run as a subquery."""
    text = table_or_query.strip()
    source = f"({text}) q" if text.lower().startswith("select ") else text
    return spark.read.jdbc(url, source, properties=properties or {})


def value_predicates(column: str, values: Sequence, include_null: bool = False) -> list[str]:
    """One predicate per distinct value, optionally one for NULL."""
    preds = [f"{column} = {v}" if not isinstance(v, str) else "{} = '{}'".format(column, v.replace("'", "''"))
             for v in values]
    if include_null:
        preds.append(f"{column} IS NULL")
    return preds


def range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Half-open ranges [b_i, b_i+1) so consecutive extracts never overlap."""
    return [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(bounds, bounds[1:])]


def bucket_predicates(column: str, buckets: int) -> list[str]:
    """One predicate per remainder; negative keys count as their distance above
    a multiple, and rows without a key belong to the first bucket."""
    rest = f"MOD(MOD({column}, {buckets}) + {buckets}, {buckets})"
    return [f"{rest} = {b}" + (f" OR {column} IS NULL" if b == 0 else "") for b in range(buckets)]


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel extract: one task per predicate."""
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = False,
               properties: dict[str, str] | None = None) -> None:
    """Append, or with `truncate` overwrite by emptying the existing table."""
    (df.write.mode("overwrite" if truncate else mode).option("truncate", truncate)
     .jdbc(url, table, properties=properties or {}))

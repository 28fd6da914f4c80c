"""Serving-store shapes: hash entries (key, field, JSON value) for a
key-value store, and documents (id plus JSON body) for a document store.

The rows are written as files here; a connector would upsert the same rows
from `foreachPartition`. Grouped values are only built for groups whose size
the caller bounds (top-k lists, fixed-length series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def hash_entries(df: DataFrame, key: Column | str, field: Column | str, value: Column,
                 collect: bool = False, order: str | None = None) -> DataFrame:
    """(key, field, value) rows with a JSON value; with `collect`, one JSON
    array per (key, field), its elements sorted by `order`."""
    if not collect:
        return df.select(_c(key).alias("key"), _c(field).alias("field"),
                         F.to_json(value).alias("value"))
    items = df.select(_c(key).alias("key"), _c(field).alias("field"),
                      F.struct(F.col(order).alias("_o"), value.alias("_v")).alias("_item"))
    return (items.groupBy("key", "field")
            .agg(F.sort_array(F.collect_list("_item")).alias("_items"))
            .select("key", "field", F.to_json(F.transform("_items", lambda x: x["_v"])).alias("value")))


def write_hash_entries(df: DataFrame, path: str, key, field, value, collect: bool = False,
                       order: str | None = None) -> None:
    if collect and order is None:
        raise ValueError("collected values need an order")
    hash_entries(df, key, field, value, collect, order).write.mode("overwrite").parquet(path)


def to_documents(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """(doc_id, body) rows: the id columns joined by ':' and the row as JSON."""
    return df.select(F.concat_ws(":", *[F.col(c).cast("string") for c in id_cols]).alias("doc_id"),
                     F.to_json(F.struct(*df.columns)).alias("body"))

"""Row-level and keyed operators with semantics beyond a single Spark call:
lenient casts, nested field renames, key-based differences, positional zips,
first/last and arg-max rows, forward fill, running totals, array-membership
joins, JSON shapes and delimited wide records.

Plain selects, filters, joins, unions, pivots and window functions are used
straight from the DataFrame API and are not wrapped here.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from orchard.operators.sequences import global_row_number, prev_value, running_max


def lenient_cast(col: Column | str, to: str = "bigint") -> Column:
    """Blank, 'null' (any case) or unparsable text becomes 0."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    parsed = F.when((c != "") & (F.lower(c) != "null"), c.try_cast(to))
    return F.coalesce(parsed, F.lit(0).cast(to))


def _renamed(dtype: DataType, chars: str) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(_clean(f.name, chars), _renamed(f.dataType, chars), f.nullable)
                           for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_renamed(dtype.elementType, chars), dtype.containsNull)
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _renamed(dtype.valueType, chars), dtype.valueContainsNull)
    return dtype


def _clean(name: str, chars: str) -> str:
    return "".join(ch for ch in name if ch not in chars)


def sanitize_field_names(df: DataFrame, chars: str = "$") -> DataFrame:
    """Remove awkward characters from column and nested field names; the
    values are left alone (a struct cast only renames fields)."""
    return df.select(*[F.col(f"`{f.name}`").cast(_renamed(f.dataType, chars)).alias(_clean(f.name, chars))
                       for f in df.schema.fields])


def difference(a: DataFrame, b: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Without keys: distinct rows of `a` not in `b` (SQL EXCEPT). With keys:
    every row of `a`, duplicates kept, whose key (NULL-safe) is absent from
    `b` — the key-based subtraction of pair collections."""
    if not keys:
        return a.subtract(b)
    bk = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(bk[f"_b_{k}"]) for k in keys])
    return a.join(bk, cond, "left_anti")


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column]) -> DataFrame:
    """Pair the n-th row of `a` with the n-th row of `b` by their orders
    (positions from one range-partitioned sort each, then an equi-join)."""
    pa = global_row_number(a, order_a, "_pos")
    pb = global_row_number(b, order_b, "_pos")
    return pa.join(pb, "_pos").drop("_pos")


def first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """First and last value of each column per key by an explicit order."""
    o = F.struct(*[F.col(c) for c in order])
    aggs = []
    for c in cols:
        aggs += [F.min_by(c, o).alias(f"first_{c}"), F.max_by(c, o).alias(f"last_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def argmax_rows(df: DataFrame, keys: Sequence[str], by: str, ties: str = "all") -> DataFrame:
    """Whole rows holding their group's maximum of `by`: every tied row, or
    with ties='one' the single row with the smallest remaining columns.
    A grouped maximum joined back, not a per-group sorted window."""
    top = df.groupBy(*keys).agg(F.max(by).alias("_max"))
    rows = df.join(top, list(keys)).where(F.col(by) == F.col("_max")).drop("_max")
    if ties == "all":
        return rows
    others = [c for c in df.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")).select(*keys, "_row.*")


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                 slice_col: Column, out: str | None = None) -> DataFrame:
    """Carry the last non-NULL `col` forward in `order` within each key
    (NULL before the first value), in sliced pieces for skewed keys."""
    marked = F.when(F.col(col).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(col).alias("_val")))
    filled = running_max(df, keys, order, marked, slice_col, out="_last")
    return filled.withColumn(out or col, F.col("_last._val")).drop("_last")


def lag_lead(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, slice_col: Column,
             default=None) -> DataFrame:
    """Previous and next value of `col` and the change from the previous."""
    from orchard.operators.sequences import next_value
    prev = prev_value(df, keys, order, col, slice_col, out=f"prev_{col}")
    both = next_value(prev, keys, order, col, slice_col=slice_col, out=f"next_{col}")
    if default is not None:
        both = both.fillna({f"prev_{col}": default, f"next_{col}": default})
    return both.withColumn(f"change_{col}", F.col(col) - F.col(f"prev_{col}"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                  slice_col: Column, out: str = "running_total") -> DataFrame:
    """Sum of `col` from each key's first row to the current one: local
    running sums per slice plus the totals of all earlier slices."""
    from pyspark.sql import Window
    keys = list(keys)
    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum(col).over(w))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(col).alias("_t"))
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_slice", F.coalesce(F.sum("_t").over(ws), F.lit(0)).alias("_before"))
    return (local.join(totals, [*keys, "_slice"])
            .withColumn(out, F.col("_local") + F.col("_before")).drop("_slice", "_local", "_before"))


def array_membership_join(left: DataFrame, array_col: str, right: DataFrame, key: str,
                          how: str = "inner") -> DataFrame:
    """Rows of `left` matched to rows of `right` whose `key` occurs in the
    left row's array (each distinct element once)."""
    exploded = left.withColumn("_member", F.explode(F.array_distinct(array_col)))
    return exploded.join(right, exploded["_member"] == right[key], how).drop("_member")


def json_shape(col: Column | str, path: str = "$") -> tuple[Column, Column]:
    """(shape, length) of the JSON value at `path`: shape is 'array',
    'object' or 'atom' (NULL when missing or not JSON); length is the array
    size, 1 for any other value and 0 when missing."""
    v = F.try_variant_get(F.try_parse_json(F.col(col) if isinstance(col, str) else col), path, "variant")
    kind = F.schema_of_variant(v)
    shape = (F.when(v.isNull() | F.is_variant_null(v), F.lit(None))
             .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
             .otherwise("atom"))
    length = (F.when(shape.isNull(), 0)
              .when(shape == "array", F.size(F.try_variant_get(v, "$", "array<variant>"))).otherwise(1))
    return shape.alias("shape"), length.alias("length")


def parse_wide_records(lines: DataFrame, col: str, sep: str, min_fields: int,
                       schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): delimited lines with at least `min_fields` fields,
    the first fields typed by `schema` (unparsable values become NULL);
    shorter lines are rejected with their field count."""
    import re
    parts = F.split(F.col(col), re.escape(sep), -1)
    counted = lines.withColumn("_parts", parts).withColumn("_n", F.size("_parts"))
    typed = [F.get(F.col("_parts"), i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    records = counted.where(F.col("_n") >= min_fields).select(*typed)
    rejects = counted.where(F.col("_n") < min_fields).select(F.col(col).alias("line"), F.col("_n").alias("fields"))
    return records, rejects


def decode_messages(messages: DataFrame, schema: str | StructType, value_col: str = "value") -> DataFrame:
    """Message bytes or text (as from a Kafka source) to typed columns, with
    the message key, partition and offset kept when present."""
    keep = [c for c in ("key", "topic", "partition", "offset", "timestamp") if c in messages.columns]
    body = F.from_json(F.col(value_col).cast("string"), schema)
    return messages.select(*keep, body.alias("_m")).select(*keep, "_m.*")


def encode_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows to (key, value) text messages: the key column as text and the
    whole row as JSON, ready for a Kafka sink."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def rows_to_cells(df: DataFrame, rowkey: str = "rowkey", family: str = "info") -> DataFrame:
    """One wide-column cell (rowkey, family, qualifier, value) per non-key
    column; NULL text becomes an empty value."""
    cols = [c for c in df.columns if c != rowkey]
    entries = F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                 F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value")) for c in cols])
    return (df.select(F.col(rowkey).cast("string").alias("rowkey"), F.explode(entries).alias("e"))
            .select("rowkey", F.lit(family).alias("family"), "e.qualifier", "e.value"))


def cells_to_rows(cells: DataFrame, mapping: dict[str, str], start: str | None = None,
                  stop: str | None = None) -> DataFrame:
    """Typed rows from cells for row keys in [start, stop): one column per
    mapped qualifier (qualifier -> Spark type), NULL when missing."""
    scoped = cells
    if start is not None:
        scoped = scoped.where(F.col("rowkey") >= start)
    if stop is not None:
        scoped = scoped.where(F.col("rowkey") < stop)
    wide = scoped.groupBy("rowkey").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q)
                                          for q in mapping])
    return wide.select("rowkey", *[F.col(q).try_cast(t).alias(q) for q, t in mapping.items()])

"""File and catalog sources and sinks: load a source as a named view, run
SQL over views, export results, and write partitioned or bucketed tables.

These replace a script dialect of LOAD / SELECT / INSERT statements with the
DataFrame reader and writer; nothing here parses SQL of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FORMATS = {"tsv": ("csv", {"sep": "\t"}), "csv": ("csv", {"sep": ","})}


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
                   names: Sequence[str] | None = None, schema: str | None = None,
                   infer_schema: bool = False) -> DataFrame:
    """CSV or TSV text; optional positional column names or a DDL schema."""
    reader = spark.read.options(sep=sep, header=header, inferSchema=infer_schema)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def load_as_view(spark: SparkSession, fmt: str, path: str, name: str,
                 options: dict[str, str] | None = None) -> str:
    """Register a source as a temporary view; fail when the name is taken."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"view or table {name!r} already exists")
    fmt, extra = _FORMATS.get(fmt, (fmt, {}))
    spark.read.format(fmt).options(**{**extra, **(options or {})}).load(path).createTempView(name)
    return name


def query_as_view(spark: SparkSession, statement: str, name: str) -> DataFrame:
    """Run SQL over registered views (or files) and name the result."""
    result = spark.sql(statement)
    result.createTempView(name)
    return result


def drop_views(spark: SparkSession, names: Iterable[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)


def write_files(df: DataFrame, fmt: str, path: str, mode: str = "overwrite",
                header: bool = True, compression: str | None = None) -> None:
    """Export as csv, tsv (tab separated), json, parquet or orc."""
    fmt, extra = _FORMATS.get(fmt, (fmt, {}))
    writer = df.write.mode(mode).format(fmt).options(**dict(extra))
    if fmt == "csv":
        writer = writer.option("header", header)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], codec: str = "zstd",
                      mode: str = "overwrite", max_records_per_file: int = 5_000_000) -> None:
    """Directory-partitioned compressed Parquet. A rebalance shuffle keeps
    rows of one partition value together while adaptive execution splits a
    value too large for one task and merges small ones, so a hot day is
    written by several tasks and quiet days do not scatter into tiny files;
    files are also capped in rows."""
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
     .option("compression", codec).option("maxRecordsPerFile", max_records_per_file).parquet(path))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`, leaving others alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def write_table(df: DataFrame, name: str, buckets: int | None = None,
                bucket_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                mode: str = "overwrite", path: str | None = None) -> None:
    """Create and fill a catalog table, optionally bucketed and sorted so
    later joins on the bucket keys need no shuffle. Rows are dealt to their
    buckets first, so that each bucket is one file. With a path the files lie
    there instead of in the warehouse."""
    if buckets:
        df = df.repartition(buckets, *bucket_by)
    writer = df.write.mode(mode)
    if path:
        writer = writer.option("path", path)
    if buckets:
        writer = writer.bucketBy(buckets, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)


def read_versions(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """One table from folders of Parquet, ORC or other self-describing files whose
    columns changed over time: a format for each folder. The columns are those
    found in any file; where a file lacks one, it is NULL. Folders without files
    are left out."""
    found = None
    for fmt, folder in folders.items():
        try:
            part = spark.read.format(fmt).option("mergeSchema", True).load(folder)
        except AnalysisException as absent:
            if absent.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    if found is None:
        raise ValueError(f"no files in {', '.join(folders.values())}")
    return found


def read_text(spark: SparkSession, path: str, encoding: str = "utf-8", whole: bool = False,
              kv_sep: str | None = None) -> DataFrame:
    """Text as one row per line (or per file with `whole`), decoded from
    `encoding` (GBK and other Java charsets included); with `kv_sep`, each
    line splits once into key and value."""
    if encoding.lower().replace("-", "") not in ("utf8",):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = spark.read.text(path, wholetext=whole)
    text = F.decode(F.col("value").cast("binary"), encoding)
    df = raw.select(text.alias("value"))
    if kv_sep is not None:
        parts = F.split(F.col("value"), _regex_literal(kv_sep), 2)
        df = df.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
    return df


def _regex_literal(text: str) -> str:
    import re
    return re.escape(text)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse vectors from LIBSVM text (label, features)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (label double, features vector) rows as LIBSVM text."""
    df.select("label", "features").write.mode(mode).format("libsvm").save(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Hadoop sequence files of text keys and values (an RDD-only format)."""
    rdd = spark.sparkContext.sequenceFile(path)
    return rdd.toDF(["key", "value"])


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write two columns as a Hadoop sequence file of text pairs."""
    df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple).saveAsSequenceFile(path)


def load_into_table(df: DataFrame, table: str, overwrite: bool = False, dynamic: bool = True) -> None:
    """Append to or overwrite an existing catalog table by column position;
    partitioned tables overwrite only the partitions present in `df` when
    `dynamic` is set."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    if dynamic:
        spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=overwrite)
    finally:
        spark.conf.set(key, before)


def avro_io(df: DataFrame | None, path: str, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` as Avro (when given) and read the folder back. Needs the
    spark-avro package on the classpath."""
    spark = spark or df.sparkSession
    try:
        if df is not None:
            df.write.mode("overwrite").format("avro").save(path)
        return spark.read.format("avro").load(path)
    except Exception as exc:
        if "avro" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError("the Avro data source is not on the classpath") from exc
        raise

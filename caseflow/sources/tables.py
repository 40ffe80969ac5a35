"""Typed readers and writers.

The raw audit log is text exactly as the ticketing system exported it, so it
is always read with an explicit all-text schema (plus the two typed load
columns) instead of inferring types.  Saved artifacts are Parquet; a missing
artifact reads as an empty typed table so that dashboards never invent
figures.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_LOG_COLS = (
    "number", "incident_state", "assignment_group", "assigned_to", "caller_id",
    "opened_at", "sys_updated_at", "resolved_at", "closed_at",
    "category", "subcategory", "contact_type", "location", "impact", "urgency", "priority",
    "cmdb_ci", "problem_id", "rfc", "vendor", "caused_by", "made_sla", "close_code", "work_notes",
)

INCIDENT_LOG_SCHEMA = T.StructType(
    [T.StructField("number", T.StringType()), T.StructField("sys_mod_count", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _TEXT_LOG_COLS[1:]]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in (
        "category", "subcategory", "priority", "impact", "urgency", "contact_type", "location")]
    + [T.StructField(c, T.IntegerType()) for c in (
        "has_cmdb_ci", "has_problem_id", "has_rfc", "has_vendor", "has_caused_by",
        "open_hour", "open_dayofweek")]
    + [T.StructField("client", T.StringType())]
)

CATALOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("subcategories", T.ArrayType(T.StringType())),
])

CATALOG_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("cat_subcat_map", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("locations", T.ArrayType(T.StringType())),
])

TRACE_SCHEMA = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("sys_mod_count", T.LongType()),
    T.StructField("sys_updated_at", T.TimestampNTZType()),
    T.StructField("incident_state", T.StringType()),
    T.StructField("assignment_group", T.StringType()),
    T.StructField("assigned_to", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    return reader.format(fmt).load(path)


#: Where a row stood in the files that it was read from: later rows compare greater.
READ_PLACE = "read_place"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, place: bool = False) -> DataFrame:
    """Headered CSV files by column name; each file may have its own column order.

    ``place`` adds the column ``READ_PLACE``: file name, then row in the file.

    Quoted cells keep commas, doubled quotes, line breaks and outer spaces.  An
    empty cell is null.  One pass finds the files' header lines: lines that name
    every column of the schema once.  A folder without such a line is an error.
    """
    names = sorted(schema.fieldNames())
    cells = F.transform(F.split(F.regexp_replace("value", '^\ufeff|"', ""), ","), F.trim)
    headers = (spark.read.text(path).select(cells.alias("names"), F.col("_metadata.file_path").alias("file"))
               .where(F.array_sort("names") == F.array(*map(F.lit, names)))
               .groupBy("names").agg(F.collect_set("file").alias("files")).collect())
    if not headers:
        raise ValueError(f"no CSV header with the columns {', '.join(names)} in {path}")
    parts = []
    for row in headers:
        ordered = T.StructType([schema[name] for name in row.names])
        table = (spark.read.schema(ordered).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
                 .option("timestampNTZFormat", "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]").csv(row.files))
        columns = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema]
        if place:  # Ids rise with the rows that a task reads, and one task reads the whole block.
            columns.append(F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                    F.monotonically_increasing_id().alias("row")).alias(READ_PLACE))
        parts.append(table.select(*columns))
    return reduce(DataFrame.unionByName, parts)


def read_incident_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw audit log with an explicit schema (Parquet or headered CSV)."""
    return _read(spark, path, INCIDENT_LOG_SCHEMA, fmt)


def read_log_export(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV exports of the audit log without update counter and load time, with each row's place in the files.

    Rows without a ticket number are dropped.
    """
    text = T.StructType([f for f in INCIDENT_LOG_SCHEMA if f.name not in ("sys_mod_count", "loaded_at")])
    return _read_csv(spark, path, text, place=True).where("number is not null")


def read_intake_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """New-ticket intake requests with an explicit schema."""
    return _read(spark, path, INTAKE_SCHEMA, fmt)


def read_service_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The maintained service catalog (Parquet or multi-line JSON records)."""
    if fmt == "json":
        return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)
    return _read(spark, path, CATALOG_SCHEMA, fmt)


def read_catalog_document(spark: SparkSession, path: str) -> DataFrame:
    """The nested catalog document (JSON) with its declared types."""
    return spark.read.schema(CATALOG_DOCUMENT_SCHEMA).json(path)


def read_traces(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved traces with their declared types, so process mining can restart from them alone."""
    if fmt == "csv":
        return (spark.read.schema(TRACE_SCHEMA).option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))
    return spark.read.schema(TRACE_SCHEMA).format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table, replacing any earlier one; an empty result keeps its schema."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    writer.format(fmt).save(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path as an object of it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def bytes_below(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getLength()


def _catalog_name(path: str) -> str:
    return f"caseflow_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a new table in hash buckets of ``key``: tables with equally many buckets join on the key without a shuffle.

    Spark takes buckets from its catalog only, so the table is also registered
    there, and the layout is noted beside it for applications with another catalog.
    """
    spark = df.sparkSession
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(_catalog_name(path)))
    fs, layout = _file_system(spark, f"{path}.layout")
    out = fs.create(layout, True)
    out.writeUTF(json.dumps({"key": key, "buckets": buckets, "schema": df.schema.jsonValue()}))
    out.close()


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """A table of :func:`write_bucketed`, with its buckets."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        fs, file = _file_system(spark, f"{path}.layout")
        source = fs.open(file)
        layout = json.loads(source.readUTF())
        source.close()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromJson(layout["schema"]))
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{layout['key']}`) "
                  f"SORTED BY (`{layout['key']}`) INTO {layout['buckets']} BUCKETS LOCATION '{place}'")
    return spark.table(name)


def new_version(folder: str) -> str:
    """A new path for a version of a saved artifact; later versions sort after earlier ones."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, path: str) -> None:
    """Marks a version as complete, once all of it is written."""
    fs, marker = _file_system(spark, f"{path}.complete")
    fs.create(marker, True).close()


def latest_version(spark: SparkSession, folder: str, since: str = "") -> str | None:
    """The newest complete version of an artifact, of those not older than ``since``; half-written ones don't count."""
    if not path_exists(spark, folder):
        return None
    done = [name.removesuffix(".complete") for name, _, _ in folder_state(spark, folder) if name.endswith(".complete")]
    newest = max(done, default="")
    return f"{folder}/{newest}" if newest and newest >= since else None


def folder_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of each entry of a folder, on any file system Hadoop can reach."""
    fs, hpath = _file_system(spark, path)
    return sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in fs.listStatus(hpath))


def read_table(spark: SparkSession, path: str | None, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a saved artifact; a missing one (or no path) is an empty table with ``schema``."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _read(spark, path, schema, fmt)

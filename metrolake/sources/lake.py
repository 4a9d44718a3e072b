"""The lake: layer folders, table writes and reads, logs and storage figures.

Layout under one root::

    bronze/<dataset>                 renamed raw copy
    silver/<dataset>                 typed, valid rows
    gold/integrated_taxi_trips       enriched trips
    gold/hourly_air_quality          hourly pollutant maps
    gold/products/<product>          summary products
    layouts/taxi_trips_by_<layout>   alternative trip layouts
    metadata/rejected_records/<dataset>
    metadata/ingestion_runs, metadata/data_products   append-only logs

Every table but the logs keeps its versions side by side: a write fills a new
folder, and a small file in the table's ``_versions`` folder makes it current.
An update writes only the partitions it changes; the small file tells in which
version's folder each of the others lies.
Readers therefore never lose files under their feet, and a stopped write leaves
the earlier version in place.  Earlier versions stay until somebody removes
them (see :func:`earlier_versions`).
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolake.session import LAKE_ROOT_SETTING, shared_folder

DEFAULT_FORMAT = "parquet"
LAKE_FORMAT_SETTING = "metrolake.lake.format"
#: How the files of each format are compressed; others keep their own default.
COMPRESSION = {"parquet": "zstd", "orc": "zstd"}
#: Further settings of each format's files.  Parquet's second version stores local times as
#: differences, so that those of trips in order of time take a fraction of the room.
FILE_OPTIONS = {"parquet": {"parquet.writer.version": "PARQUET_2_0"}}


@dataclass(frozen=True)
class Lake:
    root: str
    format: str = DEFAULT_FORMAT  # of every table and log below the root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def bronze(self, dataset: str) -> str:
        return self.path(f"bronze/{dataset}")

    def silver(self, dataset: str) -> str:
        return self.path(f"silver/{dataset}")

    def rejected(self, dataset: str) -> str:
        return self.path(f"metadata/rejected_records/{dataset}")

    def product(self, name: str) -> str:
        return self.path(f"gold/products/{name}")

    def layout(self, name: str) -> str:
        return self.path(f"layouts/taxi_trips_by_{name}")

    def staging(self, name: str) -> str:
        return self.path(f"staging/{name}")

    @property
    def gold(self) -> str:
        return self.path("gold/integrated_taxi_trips")

    @property
    def hourly_air_quality(self) -> str:
        return self.path("gold/hourly_air_quality")

    @property
    def ingestion_log(self) -> str:
        return self.path("metadata/ingestion_runs")

    @property
    def product_log(self) -> str:
        return self.path("metadata/data_products")

    @property
    def trip_keys(self) -> str:
        return self.path("metadata/trip_keys")

    @property
    def trip_changes(self) -> str:
        return self.path("gold/latest_trip_changes")

    def step_marker(self, step: str) -> str:
        return self.path(f"metadata/completed_steps/{step}.txt")


def lake_for(spark: SparkSession, source_dir: str) -> Lake:
    """The lake built from ``source_dir``.

    ``metrolake.lake.root`` names the root when set.  Otherwise each input
    folder gets its own lake inside the cluster's shared folder
    (``spark.checkpoint.dir``), keyed by the folder's path.  Tables are stored in
    the format that ``metrolake.lake.format`` names, Parquet by default.
    """
    fmt = spark.conf.get(LAKE_FORMAT_SETTING, DEFAULT_FORMAT)
    root = spark.conf.get(LAKE_ROOT_SETTING, None)
    if root:
        return Lake(root.rstrip("/"), fmt)
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return Lake(f"{shared_folder(spark)}/metrolake/lake-{digest}", fmt)


def temporary_lake(spark: SparkSession, label: str, fmt: str = DEFAULT_FORMAT) -> Lake:
    """A new, empty lake in the shared folder; it goes when the session ends."""
    lake = Lake(f"{shared_folder(spark)}/metrolake/{label}-{uuid.uuid4().hex}", fmt)
    fs, jpath = _filesystem(spark, lake.root)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    return lake


def write_folder(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                 fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> None:
    """Write rows as the whole content of a folder.

    Partitioned writes use a ``rebalance`` hint on the partition columns, so
    adaptive execution splits a large partition over many tasks and merges
    small ones, instead of one task per partition value or one small file per
    task and value.  Pass ``rebalance=False`` when every input split already
    holds a single partition value (for example a table read from folders
    partitioned the same way), which avoids the shuffle.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static").options(**FILE_OPTIONS.get(fmt, {}))
    if fmt in COMPRESSION:
        writer = writer.option("compression", COMPRESSION[fmt])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> None:
    """Write a new version of a table and make it the current one."""
    version = _write_version(df, path, partition_by, fmt, rebalance)
    parts = {part: [version] for part in _parts_of(df.sparkSession, _version_folder(path, version), len(partition_by))}
    _make_current(df.sparkSession, path, version, fmt, df.schema, partition_by, parts)


def update_table(df: DataFrame, path: str, replaced: Collection[str] = ()) -> None:
    """Add rows to a table as a new version, which keeps the files of all but the ``replaced`` partitions.

    Partitions go by their folder, such as ``pickup_year=2024/pickup_month=3``
    (see :func:`partition_folder`).  Columns that are new to the table are NULL
    in its earlier rows.
    """
    spark = df.sparkSession
    stored = _stored(spark, path)
    schema = read_table(spark, path).limit(0).unionByName(df.limit(0), allowMissingColumns=True).schema
    version = _write_version(df, path, stored["partition_by"], stored["format"])
    parts = {part: versions for part, versions in stored["parts"].items() if part not in set(replaced)}
    for part in _parts_of(spark, _version_folder(path, version), len(stored["partition_by"])):
        parts[part] = parts.get(part, []) + [version]
    _make_current(spark, path, version, stored["format"], schema, stored["partition_by"], parts)


def restore_version(spark: SparkSession, path: str, version: str) -> None:
    """Make an earlier version of a table the current one again."""
    stored = _stored(spark, path, version)
    _make_current(spark, path, _new_version(), stored["format"], StructType.fromJson(stored["schema"]),
                  stored["partition_by"], stored["parts"])


def partition_folder(columns: Collection[str], values: Collection) -> str:
    """The folder of a partition inside its table."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(columns, values))


def _new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _version_folder(path: str, version: str) -> str:
    return f"{path}/version={version}"


def _write_version(df: DataFrame, path: str, partition_by: Collection[str], fmt: str, rebalance: bool = True) -> str:
    version = _new_version()
    write_folder(df, _version_folder(path, version), tuple(partition_by), fmt, rebalance)
    return version


def _parts_of(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """The partitions that a version's folder holds, by their folders; one without a name if it isn't partitioned."""
    parts = [""]
    for _ in range(depth):
        fs, _ = _filesystem(spark, folder)
        found = [(part, f.getPath().getName()) for part in parts for f in fs.listStatus(_filesystem(spark, f"{folder}/{part}")[1])]
        parts = [f"{part}/{name}".lstrip("/") for part, name in found if "=" in name]
    return parts


def _make_current(spark: SparkSession, path: str, version: str, fmt: str, schema: StructType,
                  partition_by: Collection[str], parts: dict[str, list[str]]) -> None:
    """Show a finished version at once: a small file tells its schema and which version's folder holds each partition."""
    about = {"format": fmt, "schema": schema.jsonValue(), "partition_by": list(partition_by), "parts": parts}
    # A rename shows the finished file whole, and no file is ever overwritten.
    draft, final = f"{path}/_versions/.{version}", f"{path}/_versions/{version}"
    write_text(spark, draft, json.dumps(about))
    fs, jpath = _filesystem(spark, draft)
    if not fs.rename(jpath, _filesystem(spark, final)[1]):
        raise OSError(f"could not make {version} the current version of {path}")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's finished versions, the current one last."""
    fs, jpath = _filesystem(spark, f"{path}/_versions")
    names = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(name for name in names if not name.startswith("."))


def current_version(spark: SparkSession, path: str) -> str | None:
    return (_versions(spark, path) or [None])[-1]


def _stored(spark: SparkSession, path: str, version: str | None = None) -> dict:
    """What is noted about a version of a table, by default about the current one."""
    version = version or current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return json.loads(read_text(spark, f"{path}/_versions/{version}"))


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders with the files of a table's current version: one, or one a partition after an update."""
    version = current_version(spark, path)
    return _folders(path, version, _stored(spark, path, version)["parts"]) if version else []


def _folders(path: str, current: str, parts: dict[str, list[str]]) -> list[str]:
    versions = {version for held in parts.values() for version in held}
    if versions == {current}:
        return [_version_folder(path, version) for version in versions]
    return [f"{_version_folder(path, version)}/{part}".rstrip("/") for part, held in parts.items() for version in held]


def earlier_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders that only superseded versions of a table use, oldest first.

    The library never removes them, since a running query may still read them.
    Remove them with the storage's own tools once no such query is left.
    """
    used = {version for held in _stored(spark, path)["parts"].values() for version in held} | {current_version(spark, path)}
    fs, jpath = _filesystem(spark, path)
    written = sorted(f.getPath().getName().removeprefix("version=") for f in fs.listStatus(jpath)
                     if f.getPath().getName().startswith("version="))
    return [_version_folder(path, version) for version in written if version not in used]


def first_partition(spark: SparkSession, path: str, columns: tuple[str, ...]) -> tuple[int, ...] | None:
    """The least values of whole-numbered partition columns, from what is noted about the table."""
    places = [dict(level.split("=", 1) for level in part.split("/")) for part in _stored(spark, path)["parts"] if part]
    found = [tuple(int(place[c]) for c in columns) for place in places if all(place[c].isdigit() for c in columns)]
    return min(found, default=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table; its partition columns come last.

    The schema is stored with the version, so tables without rows can be read.
    """
    version = current_version(spark, path)
    stored = _stored(spark, path, version)
    schema, folders = StructType.fromJson(stored["schema"]), _folders(path, version, stored["parts"])
    if not folders:
        return spark.createDataFrame([], schema)
    if len(folders) == 1 and "=" not in folders[0].removeprefix(f"{path}/version="):
        return read_folder(spark, folders[0], schema, stored["format"])
    # The versions' folders look like partitions of their own; that column is not part of the table.
    reader = spark.read.format(stored["format"]).schema(schema).option("basePath", path)
    return reader.load(folders).select(*schema.names)


def read_folder(spark: SparkSession, path: str, schema: StructType,
                fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Rows of a folder that was written with this schema."""
    reader = spark.read.format(fmt)
    if fmt != "delta":  # which knows its own schema and accepts no other
        reader = reader.schema(schema)
    return reader.load(path)


def try_read_folder(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
                    merge_schema: bool = False) -> DataFrame | None:
    """The rows of a folder such as a log, or None when there are none."""
    try:
        reader = spark.read.format(fmt)
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


@functools.cache
def _java_class(jvm, name: str):
    """A Java class, looked up once: every part of its name costs a call to the JVM."""
    return functools.reduce(getattr, name.split("."), jvm)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (local, HDFS or object store)."""
    jpath = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path or pattern names, in order."""
    fs, jpath = _filesystem(spark, pattern)
    return [str(f.getPath().toString()) for f in fs.globStatus(jpath) or []]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return _java_class(spark._jvm, "org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file."""
    fs, jpath = _filesystem(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def input_state(spark: SparkSession, path: str) -> str:
    """Size and modification time of a raw input, from its own metadata alone.

    A folder is judged by the ``_SUCCESS`` file that Spark renews with every
    write; without one its changes are only seen by a new ingestion.
    """
    fs, jpath = _filesystem(spark, path)
    status = fs.getFileStatus(jpath) if fs.exists(jpath) else None
    if status is not None and status.isDirectory():
        written = _filesystem(spark, f"{path}/_SUCCESS")[1]
        status = fs.getFileStatus(written) if fs.exists(written) else None
    if status is None:
        return path
    return f"{path}|{status.getLen()}|{status.getModificationTime()}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder; only for folders that the same run has made."""
    fs, jpath = _filesystem(spark, path)
    fs.delete(jpath, True)


def append_rows(spark: SparkSession, rows: list[dict], schema: StructType, path: str,
                fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Append log rows; returns them as a DataFrame."""
    df = spark.createDataFrame(rows, schema)
    append_to_log(df.coalesce(1), path, fmt)
    return df


def append_to_log(rows: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append to a log, whose earlier rows may have other columns (see :func:`read_log`)."""
    rows.write.mode("append").format(fmt).save(path)


def read_log(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """All rows of a log, NULL where a row is older than a column; None without a log."""
    return try_read_folder(spark, path, fmt, merge_schema=True)


def storage_profile(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Data-file count and bytes per table, as a Spark job over the file listing.

    Only data files of the current versions count: names starting with ``_`` or
    ``.`` are skipped by the file source, and file contents are never read.
    """
    parts = []
    for name, path in tables.items():
        folders = current_folders(spark, path)
        if not folders:
            continue
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(folders).select(F.lit(name).alias("table_name"), "length"))
        parts.append(files)
    if not parts:
        return spark.createDataFrame([], "table_name string, file_count bigint, total_bytes bigint")
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    return (listing.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")))

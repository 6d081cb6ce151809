"""Writing warehouse tables safely.

* ``full_refresh`` writes a complete new version of a table into its own
  folder; the table's current version is the newest folder whose write
  committed (Spark's output committer leaves ``_SUCCESS`` only then). A
  failed write therefore never hides or damages the previous rows.
* ``replace_sources`` appends rows tagged with the delivery they came from,
  as one Parquet partition per source, using dynamic partition overwrite:
  writing the same source again replaces its partition instead of adding
  rows, so a rerun never loads a file twice.
* ``publish`` names stored files ``layer.table`` for SQL users;
  ``publish_view`` names a lazy DataFrame.

Paths go through the Hadoop file system API, so they may be local, HDFS or
object-store locations.
"""

from __future__ import annotations

import atexit
import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_run_dir

VERSION_PREFIX = "version="
SOURCE_COLUMN = "source_file"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            names.append(name)
    return [f"{table_dir.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table_dir}")
    return spark.read.parquet(path)


def full_refresh(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> tuple[str, int]:
    """Write all rows of ``df`` as a new version of the table and return its
    path and row count (observed during the write, not by a second pass)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return path, int(obs.get["rows"])


def replace_sources(df: DataFrame, table_dir: str, source_col: str = SOURCE_COLUMN) -> int:
    """Write ``df`` partitioned by its source column, replacing only the
    partitions of the sources it holds. Returns the rows written."""
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(source_col)
        .parquet(table_dir)
    )
    return int(obs.get["rows"])


def read_sources(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All partitions of a per-source table, with the source column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table_dir).parquet(table_dir)


def append_rows(df: DataFrame, table_dir: str) -> int:
    """Add rows to a table, keeping existing ones."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table_dir)
    return int(obs.get["rows"])


def append_files(rows: DataFrame, files: DataFrame, version: str, manifest: str) -> int:
    """Add the rows of delivered ``files`` (one column, the source) to a stored
    version, and record the files in the table at ``manifest``. The row counts
    before and after are noted first, so ``finish_append`` can complete a run that
    broke off between the two steps. One writer at a time. Returns the rows added."""
    spark = rows.sparkSession
    staged, files = stage_table(rows, "appended-rows"), stage_table(files, "appended-files")
    before, added = spark.read.parquet(version).count(), staged.count()
    note = files.select(
        SOURCE_COLUMN, F.lit(version).alias("version"), F.lit(before).alias("before"), F.lit(before + added).alias("after"))
    full_refresh(note, f"{manifest}_pending")
    append_rows(staged, version)
    full_refresh(read_current(spark, manifest).select(SOURCE_COLUMN).union(files), manifest)
    return added


def finish_append(spark: SparkSession, version: str, manifest: str) -> None:
    """Record the files of an earlier append whose rows arrived in ``version``
    but whose record did not. If no row arrived, the append can simply run again."""
    if current_version(spark, f"{manifest}_pending") is None:
        return
    held = read_current(spark, manifest).select(SOURCE_COLUMN)
    missing = read_current(spark, f"{manifest}_pending").where(F.col("version") == version).join(held, SOURCE_COLUMN, "left_anti")
    note = missing.first()
    if note is None:
        return
    rows = spark.read.parquet(version).count()
    if rows == note["after"]:
        full_refresh(held.union(missing.select(SOURCE_COLUMN)), manifest)
    elif rows != note["before"]:
        raise RuntimeError(f"{version} holds part of an append that broke off; refresh the table from its sources")


def publish(spark: SparkSession, layer: str, name: str, locations: str | list[str], layer_dir: str,
            schema: T.StructType) -> str:
    """Name the files at one or more ``locations`` as ``layer.name`` for SQL
    users, cut to the declared columns. The name is a view, so replacing it switches readers in one step."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{layer_dir}'")
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified}")  # a name from before views; its files stay
    columns = ", ".join(schema.names)
    parts = [f"SELECT {columns} FROM parquet.`{p}`" for p in ([locations] if isinstance(locations, str) else locations)]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {' UNION ALL '.join(parts) or f'SELECT {empty} WHERE false'}")
    return qualified


def publish_view(df: DataFrame, name: str) -> str:
    """A named lazy view over ``df`` for SQL users of this session."""
    df.createOrReplaceTempView(name)
    return name


def read_published(spark: SparkSession, layer: str, name: str, cols=None) -> DataFrame:
    """A published table or view by its layer-qualified name, optionally
    cut to ``cols`` so the scan reads only those columns."""
    df = spark.table(f"{layer}.{name}") if spark.catalog.tableExists(f"{layer}.{name}") else spark.table(name)
    return df.select(*cols) if cols else df


_staged: list[str] = []


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the session's shared folder
    and read it back: later steps reuse it without recomputing its lineage,
    a lost executor re-reads the files, and the planner sees its real size.
    The folder stays until ``release_staged`` or the end of the process."""
    path = new_run_dir(df.sparkSession, label)
    _staged.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Delete the folders that ``stage_table`` wrote in this process, once no
    DataFrame built on them is needed any more. Returns how many there were."""
    done = 0
    while _staged:
        fs, p = _fs(spark, _staged.pop())
        done += bool(fs.delete(p, True))
    return done


@atexit.register
def _release_at_exit() -> None:
    session = SparkSession.getActiveSession()
    if session is not None and _staged:
        release_staged(session)

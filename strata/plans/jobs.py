"""Warehouse jobs: load delivered files into bronze, refresh silver, publish
gold, audit a whole run, and merge or append new deliveries.

A warehouse lives under one root folder:

``bronze/<raw table>/source_file=<file>/``  typed rows, one partition per delivery
``silver/<table>/version=<stamp>/``          full refreshes; newest committed wins
``gold/<table>/version=<stamp>/``            files of the star schema
``gold/_releases/version=<stamp>/``          which of them make up the star: one record for all tables
``audit/load_audit/``                       one row per table per run
``quarantine/feed_lines/``                  malformed delivered lines
``staging/<run>/``                           per-run intermediate results

Intermediate results that several writes reuse are written once to the
staging folder and read back, which cuts their lineage: a lost executor
recomputes from the staged files, not from the raw input.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import DEFAULT_AS_OF
from strata.operators.history import keep_latest
from strata.operators.numbering import broadcast_if_small, number_rows
from strata.plans import models
from strata.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, SILVER_OF_RAW, SILVER_SCHEMAS
from strata.sources import feeds, sinks
from strata.sources.csv_feeds import enforce_schema as check_schema

EXTRACT_SOURCE = "__extract__"
# Raw tables whose every delivery replaces the whole list.
FULL_LISTS = ("erp_px_cat_g1v2",)
LOADED_FILES = "file_name string, table_name string, delivered_at timestamp_ntz, rows bigint, run_id string"


class LoadFailure(RuntimeError):
    """A table failed to load; ``results`` holds the tables done before it."""

    def __init__(self, layer: str, table: str, error: BaseException, results: list):
        super().__init__(f"{layer}.{table} failed: {error}")
        self.layer, self.table, self.error, self.results = layer, table, error, results


@dataclass
class TableLoad:
    layer: str
    table_name: str
    rows: int
    seconds: float
    path: str | None = None
    status: str = "ok"
    error: str | None = None


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def dir(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def staging(self, name: str) -> str:
        """A fresh staging folder for one intermediate result of this run."""
        return self.dir("staging", self.run_id, f"{name}-{uuid.uuid4().hex[:8]}")

    def bronze(self, table: str) -> DataFrame:
        """Current rows of a raw table: extract plus every loaded delivery. A
        feed that is sent as a full list counts by its latest delivery alone.
        ``source_file`` names the delivery of each row."""
        df = sinks.read_sources(self.spark, self.dir("bronze", table))
        if table in FULL_LISTS:
            df = df.where(F.col(sinks.SOURCE_COLUMN) == self.list_in_force(table))
        schema = RAW_SCHEMAS[table]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], sinks.SOURCE_COLUMN)

    def loaded_files(self) -> DataFrame:
        """Delivered files in bronze: file_name, table_name, delivered_at and rows."""
        manifest = self.dir("bronze", "_loaded_files")
        if not sinks.path_exists(self.spark, manifest):
            return self.spark.createDataFrame([], LOADED_FILES)
        return self.spark.read.schema(LOADED_FILES).parquet(manifest)

    def list_in_force(self, table: str) -> str:
        """The source of a full list that counts: the file delivered last, else the extract."""
        last = self.loaded_files().where(F.col("table_name") == table).agg(
            F.max(F.struct("delivered_at", "file_name")).alias("last")).first()["last"]
        return last["file_name"] if last else EXTRACT_SOURCE

    def silver(self, name: str) -> DataFrame:
        path = sinks.current_version(self.spark, self.dir("silver", name))
        if path is None:
            raise FileNotFoundError(f"no committed version of {name}")
        return self.spark.read.schema(SILVER_SCHEMAS[name]).parquet(path)

    def released(self) -> dict[str, list[str]]:
        """Folders of every table of the released star, read from one record."""
        paths: dict[str, list[str]] = {}
        for r in sinks.read_current(self.spark, self.dir("gold", "_releases")).orderBy("table_name", "path").collect():
            paths.setdefault(r.table_name, []).append(r.path)
        return paths

    def gold(self, name: str) -> DataFrame:
        paths = self.released().get(name)
        if not paths:
            return self.spark.createDataFrame([], GOLD_SCHEMAS[name])
        return self.spark.read.schema(GOLD_SCHEMAS[name]).parquet(*paths)


def enforce_schema(df: DataFrame, schema) -> DataFrame:
    """Hold a cleaned or published table to its declared columns, order and
    types. Raw feeds are also held to the text width on the way in."""
    return check_schema(df, schema, max_len=None)


# ---------------------------------------------------------------- bronze


def seed_bronze(wh: Warehouse, extracts: dict[str, DataFrame]) -> dict[str, int]:
    """Store the initial raw extracts as the ``__extract__`` source of each
    raw table (replacing an earlier extract, never a delivery)."""
    rows = {}
    for table, df in extracts.items():
        start = time.monotonic()
        try:
            tagged = enforce_schema(df, RAW_SCHEMAS[table]).withColumn(sinks.SOURCE_COLUMN, F.lit(EXTRACT_SOURCE))
            rows[table] = sinks.replace_sources(tagged, wh.dir("bronze", table))
        except Exception as exc:
            failed = TableLoad("bronze", table, 0, time.monotonic() - start, status="failed", error=str(exc))
            raise LoadFailure("bronze", table, exc, [failed]) from exc
    return rows


def load_bronze_csv(wh: Warehouse, paths: dict[str, str]) -> list[TableLoad]:
    """Refresh raw tables from CSV feed files, CRM feeds first, stopping at
    the first failure. Each table's extract is replaced only when its whole
    file reads and checks cleanly; otherwise the previous rows stay."""
    from strata.sources.csv_feeds import read_raw_feed

    results: list[TableLoad] = []
    for table in [t for t in RAW_TABLES if t in paths]:
        start = time.monotonic()
        try:
            df = read_raw_feed(wh.spark, paths[table], table).withColumn(sinks.SOURCE_COLUMN, F.lit(EXTRACT_SOURCE))
            rows = sinks.replace_sources(df, wh.dir("bronze", table))
        except Exception as exc:
            results.append(TableLoad("bronze", table, 0, time.monotonic() - start, status="failed", error=str(exc)))
            raise LoadFailure("bronze", table, exc, results) from exc
        results.append(TableLoad("bronze", table, rows, time.monotonic() - start))
    return results


def judge_and_stage(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Judge every delivered line once and stage the verdicts, partitioned by
    raw table so each table's load reads only its own lines."""
    path = wh.staging("judged_lines")
    feeds.judge_lines(lines, dedupe=False).write.partitionBy("table_name").parquet(path)
    return wh.spark.read.parquet(path)


def delivered_files(lines: DataFrame) -> DataFrame:
    """Every delivered file of a known feed, header-only files included."""
    return (
        lines.withColumn("table_name", feeds.feed_table(F.col("file_name")))
        .where(F.col("table_name").isNotNull())
        .groupBy("file_name", "table_name")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )


def load_bronze(wh: Warehouse, lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Load each delivered file whose data lines are all well formed into its
    raw table. A file already loaded is not loaded again; a rejected file
    changes nothing. Returns the per-file report and the rows loaded now per table."""
    judged = judge_and_stage(wh, lines)
    verdicts = delivered_files(lines).join(
        feeds.file_verdicts(judged).select("file_name", "data_lines", "first_bad_line"), "file_name", "left"
    )
    report = verdicts.select(
        "file_name",
        "table_name",
        F.when(F.col("first_bad_line").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("first_bad_line").isNull(), F.coalesce(F.col("data_lines"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("rows"),
        F.col("first_bad_line").cast("long"),
        F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
    )
    report_path = wh.staging("bronze_report")
    report.write.parquet(report_path)
    report = wh.spark.read.parquet(report_path)

    accepted = report.where(F.col("status") == "loaded").select("file_name").join(
        wh.loaded_files().select("file_name"), "file_name", "left_anti")
    to_load = judged.join(accepted, "file_name", "left_semi")

    loaded = {}
    for table in RAW_TABLES:
        start = time.monotonic()
        try:
            rows = feeds.typed_rows(to_load, table, keep=("file_name",)).withColumnRenamed("file_name", sinks.SOURCE_COLUMN)
            loaded[table] = (sinks.replace_sources(rows, wh.dir("bronze", table)), time.monotonic() - start)
        except Exception as exc:
            done = [TableLoad("bronze", t, n, seconds) for t, (n, seconds) in loaded.items()]
            done.append(TableLoad("bronze", table, 0, time.monotonic() - start, status="failed", error=str(exc)))
            raise LoadFailure("bronze", table, exc, done) from exc
    sinks.append_rows(
        report.join(accepted, "file_name", "left_semi").select(
            "file_name", "table_name", "delivered_at", "rows", F.lit(wh.run_id).alias("run_id")),
        wh.dir("bronze", "_loaded_files"),
    )
    return report.drop("delivered_at"), loaded


def quarantine_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Write every malformed delivered line, with its reason, to the
    quarantine table and return what was stored."""
    path = wh.dir("quarantine", "feed_lines", f"run={wh.run_id}")
    feeds.quarantine(feeds.judge_lines(lines, dedupe=False)).write.parquet(path)
    return wh.spark.read.parquet(path)


# ---------------------------------------------------------------- silver

SILVER_BUILDERS = {
    "silver_customers": models.silver_customers,
    "silver_products": models.product_history,
    "silver_sales": models.silver_sales,
    "silver_demographics": models.silver_demographics,
    "silver_locations": models.silver_locations,
    "silver_categories": models.silver_categories,
}
# Columns in the files of silver tables. Product versions keep their raw row for later merges; SQL users do not see it.
STORED_SCHEMAS = SILVER_SCHEMAS | {"silver_products": T.StructType([
    *SILVER_SCHEMAS["silver_products"].fields, T.StructField("raw_row", RAW_SCHEMAS["crm_prd_info"]),
    T.StructField(sinks.SOURCE_COLUMN, T.StringType())])}


def load_silver(wh: Warehouse, raw: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
                tables: tuple[str, ...] = RAW_TABLES) -> list[TableLoad]:
    """Refresh the silver tables of ``tables`` (all six by default) from the
    raw tables with one ``as_of``. Each table is a new committed version, so
    a failure keeps the previous contents; the run stops at the first
    failure and reports it."""
    results: list[TableLoad] = []
    for table in tables:
        name = SILVER_OF_RAW[table]
        start = time.monotonic()
        try:
            df = enforce_schema(SILVER_BUILDERS[name](raw[table], as_of), STORED_SCHEMAS[name])
            path, rows = sinks.full_refresh(df, wh.dir("silver", name))
            if name == "silver_sales":
                sinks.full_refresh(_sales_sources(wh), wh.dir("silver", "_sales_sources"))
            sinks.publish(wh.spark, "silver", name, path, wh.dir("silver"), SILVER_SCHEMAS[name])
        except Exception as exc:
            results.append(TableLoad("silver", name, 0, time.monotonic() - start, status="failed", error=str(exc)))
            raise LoadFailure("silver", name, exc, results) from exc
        results.append(TableLoad("silver", name, rows, time.monotonic() - start, path))
    return results


# ---------------------------------------------------------------- gold


FACT_SOURCES = "_fact_sources"


def _sales_sources(wh: Warehouse) -> DataFrame:
    """The sales sources that bronze holds; the extract alone if nothing was loaded there."""
    stored = wh.dir("bronze", "crm_sales_details")
    if not sinks.path_exists(wh.spark, stored):
        return wh.spark.createDataFrame([(EXTRACT_SOURCE,)], f"{sinks.SOURCE_COLUMN} string")
    return sinks.read_sources(wh.spark, stored).select(sinks.SOURCE_COLUMN).distinct()


# Lines whose product or customer is not in its dimension yet lie in a folder of their own.
WAITING, DONE = "waiting=true", "waiting=false"


def write_fact(wh: Warehouse, lines: DataFrame) -> tuple[str, int, list[str]]:
    """Store ``models.keyed_sales`` lines and return the version's path, its
    rows and its folders. Lines that wait for a product or customer keep their business
    keys. Each file is sorted by order date, so a date filter skips most of what it opens."""
    waits = (F.col("product_key").isNull() & F.col("sls_prd_key").isNotNull()) | (
        F.col("customer_key").isNull() & F.col("sls_cust_id").isNotNull())
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMAS["fact_sales"].fields]
    rows = lines.select(*columns, waits.alias("waiting"), *[F.when(waits, F.col(c)).alias(c) for c in ("sls_prd_key", "sls_cust_id")])
    path, count = sinks.full_refresh(rows.sortWithinPartitions("waiting", "order_date"), wh.dir("gold", "fact_sales"), ("waiting",))
    return path, count, [f"{path}/{part}" for part in (DONE, WAITING) if sinks.path_exists(wh.spark, f"{path}/{part}")]


def release_star(wh: Warehouse, paths: dict[str, list[str]]) -> None:
    """Make the files at ``paths`` the star. The record names all tables at once, so a
    run that breaks off before it leaves the old star and after it the new
    one; the SQL names follow, and ``show_released_star`` repeats that step."""
    rows = [(name, path) for name, folders in paths.items() for path in folders]
    sinks.full_refresh(wh.spark.createDataFrame(rows, "table_name string, path string").coalesce(1), wh.dir("gold", "_releases"))
    show_released_star(wh)


def show_released_star(wh: Warehouse) -> None:
    """Point ``gold.<table>`` at the released files."""
    paths = wh.released()
    for name, schema in GOLD_SCHEMAS.items():
        sinks.publish(wh.spark, "gold", name, paths.get(name, []), wh.dir("gold"), schema)


def publish_gold(wh: Warehouse, **numbering) -> list[TableLoad]:
    """Build both dimensions and then the fact from the current silver state,
    and release all three once all are written: a failed step leaves the
    published star as it was. The fact is keyed from the dimensions as stored,
    so the published keys agree by construction. The release also names the sales
    sources that the fact holds, so an incremental refresh adds only later ones."""
    results: list[TableLoad] = []

    def step(name, write):
        start = time.monotonic()
        try:
            path, rows, folders = write()
        except Exception as exc:
            results.append(TableLoad("gold", name, 0, time.monotonic() - start, status="failed", error=str(exc)))
            raise LoadFailure("gold", name, exc, results) from exc
        results.append(TableLoad("gold", name, rows, time.monotonic() - start, path))
        return folders

    def dimension(name, build):
        def write():
            path, rows = sinks.full_refresh(enforce_schema(build(), GOLD_SCHEMAS[name]), wh.dir("gold", name))
            return path, rows, [path]

        return step(name, write)

    star = {
        "dim_customers": dimension("dim_customers", lambda: models.dim_customers(
            wh.silver("silver_customers"), wh.silver("silver_demographics"), wh.silver("silver_locations"), **numbering)),
        "dim_products": dimension("dim_products", lambda: models.dim_products(
            wh.silver("silver_products"), wh.silver("silver_categories"), **numbering)),
    }
    products, customers = (wh.spark.read.parquet(*star[n]) for n in ("dim_products", "dim_customers"))
    star["fact_sales"] = step("fact_sales", lambda: write_fact(
        wh, models.keyed_sales(wh.silver("silver_sales"), products, customers)))
    held = sinks.current_version(wh.spark, wh.dir("silver", "_sales_sources"))
    release_star(wh, star | ({FACT_SOURCES: [held]} if held else {}))
    return results


def publish_gold_views(wh: Warehouse, **numbering) -> list[str]:
    """Publish the star as lazy views over the current silver tables instead
    of materializing it: every query recomputes it, so keys follow the
    silver state at query time. Suits small warehouses; large ones should
    use ``publish_gold``."""
    customers = models.dim_customers(
        wh.silver("silver_customers"), wh.silver("silver_demographics"), wh.silver("silver_locations"), **numbering
    )
    products = models.dim_products(wh.silver("silver_products"), wh.silver("silver_categories"), **numbering)
    fact = models.fact_sales(wh.silver("silver_sales"), products, customers)
    return [
        sinks.publish_view(customers, "dim_customers"),
        sinks.publish_view(products, "dim_products"),
        sinks.publish_view(fact, "fact_sales"),
    ]


# ---------------------------------------------------------------- audit

AUDIT_SCHEMA = "run_id string, layer string, table_name string, rows bigint, seconds double, status string, error string"


def load_audit(wh: Warehouse, lines: DataFrame, extracts: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run bronze, silver and gold in order with one ``as_of`` and append one
    audit row per table to the persistent audit table. A failure is recorded
    before the run stops; later tables get no row."""
    results: list[TableLoad] = []
    error: BaseException | None = None
    try:
        start = time.monotonic()
        seed_bronze(wh, extracts)
        _, loaded = load_bronze(wh, lines)
        shared = (time.monotonic() - start - sum(s for _, s in loaded.values())) / len(RAW_TABLES)
        results.extend(TableLoad("bronze", t, loaded[t][0], shared + loaded[t][1]) for t in RAW_TABLES)
        results.extend(load_silver(wh, {t: wh.bronze(t) for t in RAW_TABLES}, as_of))
        results.extend(publish_gold(wh))
    except LoadFailure as exc:
        results.extend(r for r in exc.results if r not in results)
        error = exc
    except Exception as exc:
        results.append(TableLoad("bronze", "load_bronze", 0, 0.0, status="failed", error=str(exc)))
        error = exc
    rows = [(wh.run_id, r.layer, r.table_name, int(r.rows), float(r.seconds), r.status, r.error) for r in results]
    audit = wh.spark.createDataFrame(rows, AUDIT_SCHEMA)
    sinks.append_rows(audit, wh.dir("audit", "load_audit"))
    if error is not None:
        raise error
    return wh.spark.read.parquet(wh.dir("audit", "load_audit")).where(F.col("run_id") == wh.run_id)


# ---------------------------------------------------------------- deliveries

# Where a stored customer's record came from: NULL for the extract. Kept in the files, not shown to SQL users.
ORIGIN = "delivered_at timestamp_ntz, line_no bigint"

# Newest record first; on equal dates a delivered record beats a raw one, a
# later delivery an earlier one, a later line an earlier one. A record merged
# again is the same one and keeps its load time.
MERGE_ORDER = [("cst_create_date", True), ("delivered_at", True), ("line_no", True), "dwh_create_date"]


def delivered_customers(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The newest well-formed delivered record of each customer, cleaned, with its origin."""
    judged = feeds.judge_lines(lines.where(F.col("file_name").startswith("cust_info_")), dedupe=False)
    typed = feeds.typed_rows(judged, "crm_cust_info", keep=("delivered_at", "line_no")).where(F.col("cst_id").isNotNull())
    cleaned = typed.select(
        *models.silver_customer_columns(as_of), F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
        F.col("line_no").cast("long").alias("line_no"))
    return keep_latest(cleaned, ["cst_id"], MERGE_ORDER)


def upsert_customer_deliveries(wh: Warehouse, raw: DataFrame, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge delivered customer records by id into the stored silver customers
    and return the table. Without a stored table, it is first built from the raw extract.

    Customers that no line names are copied as they are, whoever wrote them; only the named ones
    compete with their delivered records. Picking the first in a total order is
    associative, so merging files one at a time, all at once or twice gives the
    same table. The delivered side is broadcast while it is small, and the table
    is then not shuffled. A delivery's ids spread over all files however these are laid out, so
    the merge writes a new version in one commit; a failed merge leaves the old one."""
    spark, table = wh.spark, wh.dir("silver", "silver_customers")
    if sinks.current_version(spark, table) is None:
        load_silver(wh, {"crm_cust_info": raw}, as_of, ("crm_cust_info",))
    schema = SILVER_SCHEMAS["silver_customers"]
    with_origin = T.StructType([*schema.fields, *T.StructType.fromDDL(ORIGIN).fields])
    stored = spark.read.schema(with_origin).parquet(sinks.current_version(spark, table))
    incoming = sinks.stage_table(enforce_schema(delivered_customers(lines, as_of), with_origin), "incoming-customers")
    ids = broadcast_if_small(incoming.select("cst_id"))
    named = keep_latest(stored.join(ids, "cst_id", "left_semi").unionByName(incoming), ["cst_id"], MERGE_ORDER)
    path, _ = sinks.full_refresh(stored.join(ids, "cst_id", "left_anti").unionByName(named), table)
    sinks.publish(spark, "silver", "silver_customers", path, wh.dir("silver"), schema)
    return wh.silver("silver_customers")


def _append_silver_sales(wh: Warehouse, delivered: DataFrame, as_of: str) -> None:
    """Clean raw order lines and add those of files that silver sales does not
    hold yet. ``delivered`` has the source column beside the raw ones."""
    spark, manifest = wh.spark, wh.dir("silver", "_sales_sources")
    version = sinks.current_version(spark, wh.dir("silver", "silver_sales"))
    sinks.finish_append(spark, version, manifest)
    fresh = delivered.join(sinks.read_current(spark, manifest), sinks.SOURCE_COLUMN, "left_anti")
    rows = models.silver_sales(enforce_schema(fresh, RAW_SCHEMAS["crm_sales_details"]), as_of)
    files = fresh.select(sinks.SOURCE_COLUMN).distinct()
    sinks.append_files(enforce_schema(rows, SILVER_SCHEMAS["silver_sales"]), files, version, manifest)
    sinks.publish(spark, "silver", "silver_sales", version, wh.dir("silver"), SILVER_SCHEMAS["silver_sales"])


def append_sales_deliveries(wh: Warehouse, raw: DataFrame, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add every well-formed delivered sales line to the stored silver sales,
    each file once, and return the table. Without a stored table, it is
    first built from the raw extract. A file counts as added once any of its lines is."""
    if sinks.current_version(wh.spark, wh.dir("silver", "silver_sales")) is None:
        load_silver(wh, {"crm_sales_details": raw}, as_of, ("crm_sales_details",))
    judged = feeds.judge_lines(lines.where(F.col("file_name").startswith("sales_details_")), dedupe=False)
    typed = feeds.typed_rows(judged, "crm_sales_details", keep=("file_name",))
    _append_silver_sales(wh, typed.withColumnRenamed("file_name", sinks.SOURCE_COLUMN), as_of)
    return wh.silver("silver_sales")


def incremental_gold_refresh(wh: Warehouse, lines: DataFrame, as_of: str = DEFAULT_AS_OF, **numbering) -> DataFrame:
    """Bring a published star up to date with new deliveries without
    rebuilding the fact.

    New files are loaded into bronze (whole files, as ``load_bronze``). The
    dimension-side silver tables are refreshed from bronze; they are small
    next to the sales. Dimension rows keep their published surrogate key
    when their natural key (customer id; product number, whichever its version)
    was already published, and new members are numbered after the current
    maximum in dimension order, so existing fact rows stay valid. Only the
    sales lines of files not yet stored are cleaned and appended to silver
    sales, and keyed for the fact. Earlier lines that waited for a product or customer
    get its key as soon as it is there; all other fact files stay as they are. One
    release switches dimensions and fact together. Returns rows before, added and after per gold table.
    """
    spark, star = wh.spark, wh.released()
    before = {n: wh.gold(n).count() for n in GOLD_SCHEMAS}
    load_bronze(wh, lines)
    dimension_side = tuple(t for t in RAW_TABLES if t != "crm_sales_details")
    load_silver(wh, {t: wh.bronze(t) for t in dimension_side}, as_of, tables=dimension_side)

    customers = _stable_keys(
        models.customer_dimension_rows(
            wh.silver("silver_customers"), wh.silver("silver_demographics"), wh.silver("silver_locations")
        ).drop("crm_gender", "erp_gender"),
        wh.gold("dim_customers"), "customer_key", ["customer_id"], models.CUSTOMER_KEY_ORDER,
        **numbering,
    )
    products = _stable_keys(
        models.product_dimension_rows(wh.silver("silver_products"), wh.silver("silver_categories")),
        wh.gold("dim_products"), "product_key", ["product_number"], models.PRODUCT_KEY_ORDER,
        **numbering,
    )
    release, stored = {}, {}
    for name, df in (("dim_customers", customers), ("dim_products", products)):
        path, _ = sinks.full_refresh(enforce_schema(df, GOLD_SCHEMAS[name]), wh.dir("gold", name))
        release[name], stored[name] = [path], spark.read.parquet(path)

    sources = sinks.read_sources(spark, wh.dir("bronze", "crm_sales_details"))
    _append_silver_sales(wh, sources, as_of)
    fresh = sources.join(spark.read.parquet(*star[FACT_SOURCES]), sinks.SOURCE_COLUMN, "left_anti")
    clean = models.silver_sales(enforce_schema(fresh, RAW_SCHEMAS["crm_sales_details"]), as_of)
    added = models.keyed_sales(clean, stored["dim_products"], stored["dim_customers"])
    waiting = [p for p in star.get("fact_sales", []) if p.endswith(WAITING)]
    if waiting:
        lines_before = spark.read.parquet(*waiting)
        added = added.unionByName(models.link_late_members(lines_before, stored["dim_products"], stored["dim_customers"]))
    _, _, folders = write_fact(wh, added)
    release["fact_sales"] = [p for p in star.get("fact_sales", []) if p not in waiting] + folders
    release[FACT_SOURCES] = [sinks.current_version(spark, wh.dir("silver", "_sales_sources"))]
    release_star(wh, release)

    rows = [(n, before[n], after - before[n], after) for n, after in ((n, wh.gold(n).count()) for n in before)]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def _stable_keys(rows: DataFrame, published: DataFrame, key: str, natural: list[str], order: list[str],
                 **numbering) -> DataFrame:
    """Give rows the published key of their natural key; number the others
    after the published maximum, in ``order``. A natural key that fans out
    to several rows is told apart by the row's position among them (in the
    dimension order), so every row keeps a key of its own."""
    rest = [c for c in order if c not in natural]
    ranked = number_rows(rows, rest, partition_by=natural, out="__pos", **numbering)
    keys = number_rows(published.select(key, *order), rest, partition_by=natural, out="__pos", **numbering).select(
        key, "__pos", *[F.col(c).alias(f"__n_{c}") for c in natural]
    )
    cond = [ranked[c].eqNullSafe(keys[f"__n_{c}"]) for c in natural] + [ranked["__pos"] == keys["__pos"]]
    matched = ranked.join(keys, cond, "left").drop(*[f"__n_{c}" for c in natural]).drop(keys["__pos"]).drop("__pos")
    top = published.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"]
    fresh = number_rows(matched.where(F.col(key).isNull()).drop(key), order, out="__n", **numbering)
    fresh = fresh.withColumn(key, F.col("__n") + F.lit(int(top))).drop("__n")
    return matched.where(F.col(key).isNotNull()).unionByName(fresh)

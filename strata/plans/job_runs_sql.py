"""Reference SQL (DuckDB dialect) for the warehouse jobs with an exact
result, used by the tests to check the Spark jobs. ``feed_file_lines`` and
the raw tables are views under their own names; the run clock is the
default ``as_of``.

``judged_lines_cte`` restates the feed-line rules: the file prefix names
the raw table, line 1 is a header, one trailing carriage return is
removed, and a data line breaks the first of field count, text width and
value format it fails.
"""

from strata.plans.warehouse_sql import (
    GOLD_CTES,
    SILVER_CTES,
    SILVER_CUSTOMERS_SQL,
    clean_customers,
    clean_sales,
    customer_ranking,
)

# Feed file-name prefixes and the raw table each names.
FEED_TABLES = [
    ("cust_info_", "crm_cust_info"),
    ("prd_info_", "crm_prd_info"),
    ("sales_details_", "crm_sales_details"),
    ("CUST_AZ12_", "erp_cust_az12"),
    ("LOC_A101_", "erp_loc_a101"),
    ("PX_CAT_G1V2_", "erp_px_cat_g1v2"),
]

# Columns of each raw table in feed order, with their DuckDB types.
FEED_COLUMNS = {
    "crm_cust_info": [("cst_id", "BIGINT"), ("cst_key", "VARCHAR"), ("cst_firstname", "VARCHAR"),
                      ("cst_lastname", "VARCHAR"), ("cst_marital_status", "VARCHAR"), ("cst_gndr", "VARCHAR"),
                      ("cst_create_date", "DATE")],
    "crm_prd_info": [("prd_id", "BIGINT"), ("prd_key", "VARCHAR"), ("prd_nm", "VARCHAR"), ("prd_cost", "INTEGER"),
                     ("prd_line", "VARCHAR"), ("prd_start_dt", "TIMESTAMP"), ("prd_end_dt", "TIMESTAMP")],
    "crm_sales_details": [("sls_ord_num", "VARCHAR"), ("sls_prd_key", "VARCHAR"), ("sls_cust_id", "BIGINT"),
                          ("sls_order_dt", "INTEGER"), ("sls_ship_dt", "INTEGER"), ("sls_due_dt", "INTEGER"),
                          ("sls_sales", "INTEGER"), ("sls_quantity", "INTEGER"), ("sls_price", "INTEGER")],
    "erp_cust_az12": [("cid", "VARCHAR"), ("bdate", "DATE"), ("gen", "VARCHAR")],
    "erp_loc_a101": [("cid", "VARCHAR"), ("cntry", "VARCHAR")],
    "erp_px_cat_g1v2": [("id", "VARCHAR"), ("cat", "VARCHAR"), ("subcat", "VARCHAR"), ("maintenance", "VARCHAR")],
}

_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _table_of(col: str) -> str:
    whens = " ".join(f"WHEN starts_with({col}, '{p}') THEN '{t}'" for p, t in FEED_TABLES)
    return f"CASE {whens} END"


def _value_ok(f: str, typ: str) -> str:
    if typ == "VARCHAR":
        return "true"
    if typ in ("BIGINT", "INTEGER"):
        check = f"regexp_full_match({f}, '-?[0-9]+') AND try_cast({f} AS {typ}) IS NOT NULL"
    elif typ == "DATE":
        check = f"regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL"
    else:
        check = f"regexp_full_match({f}, '{_TS}') AND try_strptime(substring({f}, 1, 10), '%Y-%m-%d') IS NOT NULL"
    return f"({f} = '' OR ({check}))"


def _reason(table: str) -> str:
    cols = FEED_COLUMNS[table]
    fields = [f"fields[{i + 1}]" for i in range(len(cols))]
    too_long = " OR ".join(f"length({f}) > 50" for f, (_, t) in zip(fields, cols) if t == "VARCHAR") or "false"
    ok = " AND ".join(_value_ok(f, t) for f, (_, t) in zip(fields, cols))
    return (
        f"CASE WHEN len(fields) <> {len(cols)} THEN 'field_count' WHEN {too_long} THEN 'too_long' "
        f"WHEN NOT ({ok}) THEN 'bad_value' END"
    )


def _typed(f: str, typ: str) -> str:
    if typ == "VARCHAR":
        return f"nullif({f}, '')"
    if typ in ("BIGINT", "INTEGER"):
        return f"try_cast(nullif({f}, '') AS {typ})"
    if typ == "DATE":
        return f"CAST(try_strptime(nullif({f}, ''), '%Y-%m-%d') AS DATE)"
    return (
        f"CASE WHEN length({f}) = 10 THEN try_strptime({f}, '%Y-%m-%d') "
        f"WHEN {f} <> '' THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"
    )


def typed_rows_cte(name: str, table: str, extra: str = "", source: str = "judged") -> str:
    """CTE ``name``: well-formed delivered lines of ``table`` in ``source`` as typed rows."""
    cols = ", ".join(f"{_typed(f'fields[{i + 1}]', t)} AS {c}" for i, (c, t) in enumerate(FEED_COLUMNS[table]))
    return f"{name} AS (SELECT {cols}{extra} FROM {source} WHERE table_name = '{table}' AND reason IS NULL)"


def judged_lines_cte() -> str:
    reasons = " ".join(f"WHEN '{t}' THEN {_reason(t)}" for t in FEED_COLUMNS)
    return f"""lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, delivered_at, line_no, line FROM feed_file_lines
),
split AS (
  SELECT *, {_table_of("file_name")} AS table_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
  FROM lines
),
judged AS (
  SELECT file_name, delivered_at, line_no, line, table_name, fields, CASE table_name {reasons} END AS reason
  FROM split WHERE table_name IS NOT NULL AND line_no > 1
)"""


LOAD_BRONZE_SQL = f"""WITH {judged_lines_cte()},
files AS (SELECT file_name, table_name FROM split WHERE table_name IS NOT NULL GROUP BY 1, 2),
verdicts AS (SELECT file_name, count(*) AS data_lines,
               min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line FROM judged GROUP BY file_name)
SELECT f.file_name, f.table_name,
  CASE WHEN v.first_bad_line IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
  CAST(CASE WHEN v.first_bad_line IS NULL THEN coalesce(v.data_lines, 0) ELSE 0 END AS BIGINT) AS rows,
  CAST(v.first_bad_line AS BIGINT) AS first_bad_line
FROM files f LEFT JOIN verdicts v USING (file_name)"""

QUARANTINE_FEED_LINES_SQL = f"""WITH {judged_lines_cte()}
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

LOAD_SILVER_SQL = f"""WITH {SILVER_CTES}
SELECT 'silver_customers' AS table_name, count(*) AS rows FROM silver_customers
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver_demographics', count(*) FROM silver_demographics
UNION ALL SELECT 'silver_locations', count(*) FROM silver_locations
UNION ALL SELECT 'silver_categories', count(*) FROM silver_categories"""

PUBLISH_GOLD_SQL = f"""WITH {GOLD_CTES}
SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

UPSERT_CUSTOMER_DELIVERIES_SQL = f"""WITH {judged_lines_cte()},
{typed_rows_cte("delivered", "crm_cust_info", ", 1 AS from_delivery, delivered_at, line_no")},
records AS (
  SELECT *, 0 AS from_delivery, CAST(NULL AS TIMESTAMP) AS delivered_at, CAST(NULL AS BIGINT) AS line_no
  FROM crm_cust_info
  UNION ALL BY NAME SELECT * FROM delivered
),
ranked AS ({customer_ranking("records", "from_delivery DESC, delivered_at DESC NULLS LAST, line_no DESC NULLS LAST,")})
{clean_customers("ranked")}"""

APPEND_SALES_DELIVERIES_SQL = f"""WITH {judged_lines_cte()},
{typed_rows_cte("delivered", "crm_sales_details")},
all_sales AS (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM delivered)
{clean_sales("all_sales")}"""

_TRACKED = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")

CUSTOMER_DELIVERY_CHANGES_SQL = f"""WITH earlier AS ({SILVER_CUSTOMERS_SQL}), later AS ({UPSERT_CUSTOMER_DELIVERIES_SQL})
""" + "\nUNION ALL ".join(
    f"""SELECT l.cst_id, CASE WHEN e.cst_id IS NULL THEN 'new' ELSE 'changed' END AS change, '{c}' AS column_name,
  CAST(e.{c} AS VARCHAR) AS old_value, CAST(l.{c} AS VARCHAR) AS new_value
FROM later l LEFT JOIN earlier e ON e.cst_id = l.cst_id WHERE e.{c} IS DISTINCT FROM l.{c}"""
    for c in _TRACKED
)

"""Reference SQL (DuckDB dialect) for the jobs that follow delivered files."""

from strata.plans.job_runs_sql import FEED_COLUMNS, judged_lines_cte, typed_rows_cte
from strata.plans.warehouse_sql import GOLD_CTES, SILVER_CTES

# Raw tables as a load leaves them: the extract and the lines of whole files; the newest category list alone.
_LOADED = ",\n".join(typed_rows_cte(f"new_{t}", t, ", file_name, line_no", "accepted") for t in FEED_COLUMNS)
_RAW = ",\n".join(
    f"{t} AS (SELECT * FROM main.{t} UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no) FROM new_{t})"
    for t in FEED_COLUMNS if t != "erp_px_cat_g1v2"
)


def _equal(left: str, right: str, table: str) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c, _ in FEED_COLUMNS[table])


def _key(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def _outcome(table: str, case: str) -> str:
    return f"SELECT file_name, line_no, '{table}' AS table_name, CASE {case} ELSE 'in_gold' END AS outcome FROM new_{table} n"


def _no_customer(cid: str) -> str:
    return f"WHEN NOT EXISTS (FROM dim_customers d WHERE {_key('d.customer_number')} = {_key(cid)}) THEN 'unlinked'"


TRACE_DELIVERED_LINES_SQL = f"""WITH {judged_lines_cte()},
refused AS (SELECT DISTINCT file_name FROM judged WHERE reason IS NOT NULL),
accepted AS (SELECT * FROM judged WHERE file_name NOT IN (FROM refused)),
{_LOADED},
in_force AS (SELECT file_name FROM split WHERE table_name = 'erp_px_cat_g1v2' AND file_name NOT IN (FROM refused)
  ORDER BY delivered_at DESC, file_name DESC LIMIT 1),
{_RAW},
erp_px_cat_g1v2 AS (SELECT * FROM main.erp_px_cat_g1v2 WHERE NOT EXISTS (FROM in_force)
  UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no) FROM new_erp_px_cat_g1v2 WHERE file_name IN (FROM in_force)),
{GOLD_CTES}
SELECT file_name, line_no, table_name, CASE WHEN reason IS NOT NULL THEN 'malformed' ELSE 'held_back' END AS outcome
FROM judged WHERE file_name IN (FROM refused)
UNION ALL {_outcome("crm_cust_info", f"WHEN NOT EXISTS (FROM cust_ranked k WHERE k.rn = 1 AND {_equal('k', 'n', 'crm_cust_info')}) THEN 'superseded'")}
UNION ALL {_outcome("crm_prd_info", f"WHEN NOT EXISTS (FROM prd_next k WHERE k.next_start IS NULL AND {_equal('k', 'n', 'crm_prd_info')}) THEN 'superseded'")}
UNION ALL {_outcome("crm_sales_details", f"WHEN NOT EXISTS (FROM dim_products d WHERE {_key('d.product_number')} = {_key('n.sls_prd_key')}) OR NOT EXISTS (FROM dim_customers d WHERE d.customer_id = n.sls_cust_id) THEN 'unlinked'")}
UNION ALL {_outcome("erp_cust_az12", _no_customer("CASE WHEN upper(substring(n.cid, 1, 3)) = 'NAS' THEN substring(n.cid, 4) ELSE n.cid END"))}
UNION ALL {_outcome("erp_loc_a101", _no_customer("replace(n.cid, '-', '')"))}
UNION ALL {_outcome("erp_px_cat_g1v2", f"WHEN n.file_name NOT IN (FROM in_force) THEN 'superseded' WHEN NOT EXISTS (FROM dim_products d WHERE {_key('d.category_id')} = {_key('n.id')}) THEN 'unlinked'")}"""

MERGE_PRODUCT_DELIVERIES_SQL = f"""WITH {judged_lines_cte()},
{typed_rows_cte("delivered", "crm_prd_info")},
crm_prd_info AS (SELECT * FROM main.crm_prd_info UNION ALL BY NAME SELECT * FROM delivered),
{SILVER_CTES}
SELECT * FROM silver_products"""


def _spaced(*columns: str) -> str:
    return " OR ".join(f"{c} <> trim({c}, ' ')" for c in columns)


def _bad_date(c: str, low: int | None = None) -> str:
    return f"{c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101" + (f" OR {c} < {low}" if low else "")


_ROW_TESTS = [
    ("crm_cust_info", "check_name_spaces", _spaced("cst_firstname", "cst_lastname")),
    ("crm_prd_info", "check_product_cost", "prd_cost IS NULL OR prd_cost < 0"),
    ("crm_prd_info", "check_product_dates", "prd_end_dt < prd_start_dt"),
    ("crm_prd_info", "check_product_name_spaces", _spaced("prd_nm")),
    ("crm_sales_details", "check_order_number_spaces", _spaced("sls_ord_num")),
    ("crm_sales_details", "check_sales_int_dates",
     f"{_bad_date('sls_order_dt')} OR {_bad_date('sls_ship_dt', 19000101)} OR {_bad_date('sls_due_dt', 19000101)}"),
    ("crm_sales_details", "check_sales_date_order", "sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    ("crm_sales_details", "preview_measure_repairs",
     "coalesce(sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price, true)"),
    ("erp_cust_az12", "check_birth_dates", "bdate < DATE '1924-01-01' OR bdate > DATE '2026-04-01'"),
    ("erp_px_cat_g1v2", "check_category_spaces", _spaced("id", "cat", "subcat", "maintenance")),
]

DELIVERY_QUALITY_SQL = f"""WITH {judged_lines_cte()},
{", ".join(typed_rows_cte(f"new_{t}", t, ", file_name, line_no") for t in FEED_COLUMNS)},
files AS (SELECT file_name, table_name, count(*) FILTER (line_no > 1) AS lines FROM split WHERE table_name IS NOT NULL GROUP BY ALL),
found AS (
  SELECT file_name, 'malformed' AS check_name, count(*) AS violations FROM judged WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT file_name, 'repeated', count(*) - count(DISTINCT line) FROM judged GROUP BY ALL
  {" ".join(f"UNION ALL SELECT file_name, '{name}', count(*) FROM new_{t} WHERE {test} GROUP BY ALL" for t, name, test in _ROW_TESTS)}
),
checks AS (SELECT * FROM (VALUES {", ".join(f"('{t}', '{name}')" for t, name, _ in _ROW_TESTS)}) c(table_name, check_name)
  UNION ALL SELECT t.table_name, g.check_name FROM (SELECT DISTINCT table_name FROM files) t, (VALUES ('malformed'), ('repeated')) g(check_name))
SELECT f.file_name, f.table_name, c.check_name, CAST(f.lines AS BIGINT) AS lines, CAST(coalesce(v.violations, 0) AS BIGINT) AS violations
FROM files f JOIN checks c USING (table_name) LEFT JOIN found v ON v.file_name = f.file_name AND v.check_name = c.check_name"""

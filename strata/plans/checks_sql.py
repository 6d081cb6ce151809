"""Reference SQL (DuckDB dialect) for the data-quality checks, used by the
tests to check the Spark versions. Raw feed tables are views under their
own names; silver and gold tables come from ``warehouse_sql``."""

from strata.plans.warehouse_sql import AS_OF_DATE, GOLD_CTES, SILVER_CTES

_CUST = "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"
_SALES = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"


def _edge(c: str) -> str:
    return f"coalesce({c} <> trim({c}, ' '), false)"


CUSTOMER_RANK_CTE = f"""ranked AS (
  SELECT {_CUST}, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS INTEGER) AS record_rank
  FROM crm_cust_info
)"""

CHECK_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL"""

RANK_CUSTOMER_RECORDS_SQL = f"WITH {CUSTOMER_RANK_CTE} SELECT * FROM ranked"

SUPERSEDED_CUSTOMER_RECORDS_SQL = f"WITH {CUSTOMER_RANK_CTE} SELECT * FROM ranked WHERE record_rank > 1"

CHECK_NAME_SPACES_SQL = f"""
SELECT {_CUST} FROM crm_cust_info WHERE {_edge('cst_firstname')} OR {_edge('cst_lastname')}"""

CUSTOMERS_MISSING_MARITAL_STATUS_SQL = """
SELECT DISTINCT cst_id, cst_marital_status FROM crm_cust_info WHERE cst_marital_status IS NULL"""

CHECK_PRODUCT_IDS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL"""

PRODUCTS_UNKNOWN_CATEGORY_SQL = """
WITH p AS (SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info)
SELECT prd_id, prd_key, cat_id FROM p
WHERE cat_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM erp_px_cat_g1v2 c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))"""

PRODUCTS_NEVER_SOLD_SQL = """
WITH p AS (SELECT prd_id, prd_key, substring(prd_key, 7) AS product_number FROM crm_prd_info)
SELECT prd_id, prd_key, product_number FROM p
WHERE product_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM crm_sales_details s
  WHERE s.sls_prd_key IS NOT NULL AND upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' ')))"""

CHECK_PRODUCT_COST_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"""

CHECK_PRODUCT_DATES_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"""

PROFILE_CODE_DOMAINS_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, CAST(cst_marital_status AS VARCHAR) AS value, count(*) AS row_count FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12 GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY 3"""

AUDIT_GENDER_MAPPING_SQL = """
SELECT DISTINCT gen AS raw_value,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS clean_value
FROM erp_cust_az12"""

AUDIT_COUNTRY_MAPPING_SQL = """
SELECT DISTINCT cntry AS raw_value,
  CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
       ELSE trim(cntry, ' ') END AS clean_value
FROM erp_loc_a101"""

AUDIT_GENDER_SOURCES_SQL = f"""WITH {GOLD_CTES}
SELECT DISTINCT crm_gender, erp_gender, gender FROM customer_rows"""

CHECK_CUSTOMER_FANOUT_SQL = f"""WITH {GOLD_CTES}
SELECT customer_id, count(*) AS row_count FROM customer_rows GROUP BY customer_id HAVING count(*) > 1"""

CHECK_PRODUCT_FANOUT_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, count(*) AS row_count FROM product_rows GROUP BY product_id HAVING count(*) > 1"""

CHECK_PRODUCT_NUMBER_UNIQUE_SQL = f"""WITH {GOLD_CTES}
SELECT min(product_number) AS product_number, count(*) AS duplicate_count FROM dim_products
GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1"""

CHECK_SURROGATE_KEYS_SQL = f"""WITH {GOLD_CTES}
SELECT 'dim_customers' AS table_name, customer_key AS surrogate_key, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING count(*) > 1"""

CHECK_STAR_INTEGRITY_SQL = f"""WITH {GOLD_CTES}
SELECT f.* FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)"""

CHECK_CATEGORY_SPACES_SQL = f"""
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE {_edge('id')} OR {_edge('cat')} OR {_edge('subcat')} OR {_edge('maintenance')}"""


def _width(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS too_long, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {table} WHERE length({c}) > 50 HAVING count(*) > 0"
        for c in cols
    ]
    return "\nUNION ALL ".join(parts)


CHECK_TEXT_WIDTH_SQL = "\nUNION ALL ".join([
    _width("crm_cust_info", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]),
    _width("crm_prd_info", ["prd_key", "prd_nm", "prd_line"]),
    _width("crm_sales_details", ["sls_ord_num", "sls_prd_key"]),
    _width("erp_cust_az12", ["cid", "gen"]),
    _width("erp_loc_a101", ["cid", "cntry"]),
    _width("erp_px_cat_g1v2", ["id", "cat", "subcat", "maintenance"]),
])

CHECK_ORDER_NUMBER_SPACES_SQL = f"SELECT {_SALES} FROM crm_sales_details WHERE {_edge('sls_ord_num')}"

SALES_UNKNOWN_PRODUCTS_SQL = f"""WITH {SILVER_CTES}
SELECT {_SALES} FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))"""

SALES_UNKNOWN_CUSTOMERS_SQL = f"""
SELECT {_SALES} FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)"""


def _int_date_fail(c: str, lo: int | None) -> str:
    low = f" OR {c} < {lo}" if lo is not None else ""
    return (
        f"SELECT sls_ord_num, '{c}' AS date_column, CAST(nullif({c}, 0) AS INTEGER) AS bad_value FROM crm_sales_details "
        f"WHERE {c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101{low}"
    )


CHECK_SALES_INT_DATES_SQL = "\nUNION ALL ".join([
    _int_date_fail("sls_order_dt", None),
    _int_date_fail("sls_ship_dt", 19000101),
    _int_date_fail("sls_due_dt", 19000101),
])

CHECK_SALES_DATE_ORDER_SQL = f"""
SELECT {_SALES} FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""

CHECK_SALES_MEASURES_SQL = f"""WITH {SILVER_CTES}
SELECT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)"""

PREVIEW_MEASURE_REPAIRS_SQL = """
SELECT sls_sales AS old_sales, sls_quantity, sls_price AS old_price,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
            OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
       THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS new_sales,
  CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
       THEN CASE WHEN sls_quantity <> 0 THEN CAST(sls_sales AS BIGINT) // sls_quantity END
       ELSE sls_price END AS INTEGER) AS new_price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)"""

DEMOGRAPHICS_UNKNOWN_CUSTOMERS_SQL = f"""WITH {SILVER_CTES},
d AS (SELECT cid, CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS aligned_cid,
  bdate, gen FROM erp_cust_az12)
SELECT cid, aligned_cid, bdate, gen FROM d
WHERE aligned_cid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.aligned_cid, ' ')))"""

CHECK_BIRTH_DATES_SQL = f"""
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_DATE}"""

LOCATIONS_UNKNOWN_CUSTOMERS_SQL = f"""WITH {SILVER_CTES},
l AS (SELECT cid, replace(cid, '-', '') AS aligned_cid, cntry FROM erp_loc_a101)
SELECT cid, aligned_cid, cntry FROM l
WHERE aligned_cid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.aligned_cid, ' ')))"""

CHECK_VERSION_DATE_ORDER_SQL = f"""WITH {SILVER_CTES}
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt"""

CHECK_OPEN_VERSIONS_SQL = f"""WITH {SILVER_CTES}
SELECT min(prd_key) AS full_key, count(*) AS versions, count(*) FILTER (WHERE next_start IS NULL) AS open_versions
FROM prd_next GROUP BY upper(rtrim(prd_key, ' '))
HAVING count(*) FILTER (WHERE next_start IS NULL) <> 1"""

CHECK_PRODUCT_NAME_SPACES_SQL = f"""WITH {SILVER_CTES}
SELECT 'bronze' AS layer, prd_id, prd_nm FROM crm_prd_info WHERE {_edge('prd_nm')}
UNION ALL SELECT 'silver', prd_id, prd_nm FROM silver_products WHERE {_edge('prd_nm')}"""

PROFILE_CLEAN_DOMAINS_SQL = f"""WITH {GOLD_CTES}
SELECT 'silver_customers' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value,
  count(*) AS row_count FROM silver_customers GROUP BY 3
UNION ALL SELECT 'silver_customers', 'cst_gndr', cst_gndr, count(*) FROM silver_customers GROUP BY 3
UNION ALL SELECT 'silver_products', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'silver_demographics', 'gen', gen, count(*) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'silver_locations', 'cntry', cntry, count(*) FROM silver_locations GROUP BY 3
UNION ALL SELECT 'dim_customers', 'gender', gender, count(*) FROM dim_customers GROUP BY 3"""

RECONCILE_LAYERS_SQL = f"""WITH {GOLD_CTES},
raw AS (
  SELECT date_trunc('month', try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d'))::DATE AS m, count(*) AS n,
    coalesce(sum(sls_sales), 0) AS amount
  FROM (SELECT CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231 THEN sls_order_dt END AS sls_order_dt, sls_sales
        FROM crm_sales_details) GROUP BY 1),
clean AS (SELECT date_trunc('month', sls_order_dt)::DATE AS m, count(*) AS n, coalesce(sum(sls_sales), 0) AS amount
  FROM silver_sales GROUP BY 1),
star AS (SELECT date_trunc('month', order_date)::DATE AS m, count(*) AS n, coalesce(sum(sales_amount), 0) AS amount
  FROM fact_sales GROUP BY 1)
SELECT c.m AS order_month, r.n AS raw_lines, c.n AS silver_lines, s.n AS gold_lines,
  CAST(r.amount AS BIGINT) AS raw_amount, CAST(c.amount AS BIGINT) AS silver_amount, CAST(s.amount AS BIGINT) AS gold_amount,
  CAST(c.amount - r.amount AS BIGINT) AS repaired_amount, CAST(s.amount - c.amount AS BIGINT) AS multiplied_amount,
  CASE WHEN s.n = c.n AND s.amount = c.amount THEN 'ok' ELSE 'differs' END AS status
FROM clean c JOIN raw r ON r.m IS NOT DISTINCT FROM c.m JOIN star s ON s.m IS NOT DISTINCT FROM c.m"""

"""Reference SQL (DuckDB dialect) for the warehouse tables, used by the tests
to check the Spark jobs. The raw feed tables are views under their own
names; the run clock is the default ``as_of``, 2026-04-01 00:00:00.

Dialect notes: ``trim(s, ' ')`` strips only spaces, as Spark's ``trim``
does; ``//`` truncates toward zero; every window states its NULL order.
"""

AS_OF_TS = "TIMESTAMP '2026-04-01 00:00:00'"
AS_OF_DATE = "DATE '2026-04-01'"


def _int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def customer_ranking(rel: str, extra_order: str = "") -> str:
    """Rank customer records of ``rel`` newest first per id (NULL ids dropped)."""
    return f"""SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, {extra_order}
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM {rel} WHERE cst_id IS NOT NULL"""


def clean_customers(rel: str) -> str:
    """Silver customer columns from the rank-1 rows of ``rel``."""
    return f"""SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
    cst_create_date, {AS_OF_TS} AS dwh_create_date
  FROM {rel} WHERE rn = 1"""


def clean_sales(rel: str) -> str:
    """Silver sales columns from raw order lines in ``rel``."""
    return f"""SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
    {_int_date("sls_order_dt")} AS sls_order_dt,
    {_int_date("sls_ship_dt")} AS sls_ship_dt,
    {_int_date("sls_due_dt")} AS sls_due_dt,
    CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
              OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
         THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CASE WHEN sls_quantity <> 0 THEN CAST(sls_sales AS BIGINT) // sls_quantity END
         ELSE sls_price END AS INTEGER) AS sls_price,
    {AS_OF_TS} AS dwh_create_date
  FROM {rel}"""


SILVER_CTES = f"""
cust_ranked AS (
  {customer_ranking("crm_cust_info")}
),
silver_customers AS (
  {clean_customers("cust_ranked")}
),
prd_next AS (
  SELECT *, lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY
      prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
      prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS next_start
  FROM crm_prd_info
),
silver_products AS (
  SELECT CAST(prd_id AS BIGINT) AS prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
    substring(prd_key, 7) AS prd_key, prd_nm, CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(next_start AS DATE) - 1 AS prd_end_dt,
    {AS_OF_TS} AS dwh_create_date
  FROM prd_next
),
silver_sales AS (
  {clean_sales("crm_sales_details")}
),
silver_demographics AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= {AS_OF_DATE} THEN bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
    {AS_OF_TS} AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
         WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
         ELSE trim(cntry, ' ') END AS cntry,
    {AS_OF_TS} AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, {AS_OF_TS} AS dwh_create_date FROM erp_px_cat_g1v2
)"""

GOLD_CTES = SILVER_CTES + """,
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender, d.bdate AS birthdate,
    c.cst_create_date AS create_date, c.cst_gndr AS crm_gender, d.gen AS erp_gender
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
      first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
      marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
      create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
  FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS line,
    p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
      product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
      category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
      cost ASC NULLS FIRST, line ASC NULLS FIRST) AS BIGINT) AS product_key,
    product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, line, start_date
  FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)"""


def _select(cte_block: str, body: str) -> str:
    return f"WITH {cte_block}\n{body}"


SILVER_CUSTOMERS_SQL = _select(SILVER_CTES, "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = _select(SILVER_CTES, "SELECT * FROM silver_products")
SILVER_SALES_SQL = _select(SILVER_CTES, "SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = _select(SILVER_CTES, "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = _select(SILVER_CTES, "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = _select(SILVER_CTES, "SELECT * FROM silver_categories")
DIM_CUSTOMERS_SQL = _select(GOLD_CTES, "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _select(GOLD_CTES, "SELECT * FROM dim_products")
FACT_SALES_SQL = _select(GOLD_CTES, "SELECT * FROM fact_sales")
PRODUCT_VERSION_HISTORY_SQL = _select(SILVER_CTES, """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.cat_id AS category_id, c.cat AS category,
  c.subcat AS subcategory, p.prd_cost AS cost, p.prd_line AS line, p.prd_start_dt AS valid_from,
  p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current
FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))""")

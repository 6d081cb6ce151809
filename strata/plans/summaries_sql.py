"""Reference SQL (DuckDB dialect) for the customer and sales summaries, used by the tests."""

from strata.plans.warehouse_sql import AS_OF_DATE, SILVER_CTES

_LINES = f"""{SILVER_CTES},
product_category AS (
  SELECT p.k, min(c.cat) AS category
  FROM (SELECT upper(rtrim(prd_key, ' ')) AS k, cat_id, row_number() OVER (PARTITION BY upper(rtrim(prd_key, ' '))
          ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id DESC NULLS LAST) AS rn
        FROM silver_products WHERE prd_end_dt IS NULL) p
  LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.rn = 1 GROUP BY p.k
),
lines AS (
  SELECT s.*, upper(rtrim(s.sls_ord_num, ' ')) AS order_id, p.category
  FROM silver_sales s LEFT JOIN product_category p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
),
profiles AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
    coalesce(min(nullif(l.cntry, 'N/A')), 'N/A') AS country,
    coalesce(nullif(c.cst_gndr, 'N/A'), min(nullif(d.gen, 'N/A')), 'N/A') AS gender, min(d.bdate) AS birthdate
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
  GROUP BY c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_gndr
)"""

CUSTOMER_360_SQL = f"""WITH {_LINES},
favourite AS (
  SELECT sls_cust_id, category, row_number() OVER (PARTITION BY sls_cust_id ORDER BY revenue DESC, category) AS rn
  FROM (SELECT sls_cust_id, category, sum(coalesce(sls_sales, 0)) AS revenue FROM lines
        WHERE category IS NOT NULL GROUP BY 1, 2)
)
SELECT p.*, min(l.sls_order_dt) FILTER (l.sls_order_dt <= {AS_OF_DATE}) AS first_order_date,
  max(l.sls_order_dt) FILTER (l.sls_order_dt <= {AS_OF_DATE}) AS last_order_date,
  count(DISTINCT l.order_id) AS orders, CAST(coalesce(sum(l.sls_quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(l.sls_sales), 0) AS BIGINT) AS revenue, any_value(f.category) AS top_category
FROM profiles p
LEFT JOIN lines l ON l.sls_cust_id = p.customer_id
LEFT JOIN favourite f ON f.sls_cust_id = p.customer_id AND f.rn = 1
GROUP BY ALL"""

SALES_CUBE_SQL = f"""WITH {_LINES},
placed AS (
  SELECT l.*, CAST(year(l.sls_order_dt) AS INTEGER) AS order_year, p.country
  FROM lines l LEFT JOIN profiles p ON l.sls_cust_id = p.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
  order_year, category, country, count(*) AS lines, count(DISTINCT order_id) AS orders,
  count(DISTINCT sls_cust_id) AS customers, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM placed GROUP BY CUBE (order_year, category, country)"""

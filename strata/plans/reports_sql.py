"""Reference SQL (DuckDB dialect) for the reports with an exact answer, used
by the tests to check the Spark versions. Estimates and samples have none."""

from strata.plans.warehouse_sql import AS_OF_DATE, GOLD_CTES, SILVER_CTES

_FACT_CATEGORY = """fc AS (
  SELECT f.*, p.category FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
)"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES}, {_FACT_CATEGORY}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, count(*) AS lines,
  count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM fc GROUP BY 1, 2"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES},
rev AS (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY product_key),
r AS (SELECT p.category, rev.product_key, p.product_number, rev.revenue,
        row_number() OVER (PARTITION BY p.category ORDER BY rev.revenue DESC NULLS LAST, rev.product_key ASC) AS rank
      FROM rev LEFT JOIN dim_products p ON rev.product_key = p.product_key)
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, revenue FROM r WHERE rank <= 10"""

CUSTOMER_RFM_SQL = f"""WITH {GOLD_CTES}
SELECT customer_key, max(order_date) AS last_order_date,
  CAST({AS_OF_DATE} - max(order_date) AS INTEGER) AS recency_days,
  count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {GOLD_CTES},
m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(order_month) AS cohort_month FROM m GROUP BY customer_key)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.order_month) AS INTEGER) AS months_since,
  count(DISTINCT m.customer_key) AS customers
FROM m JOIN c USING (customer_key) GROUP BY 1, 2"""

SALES_BY_COUNTRY_GENDER_SQL = f"""WITH {GOLD_CTES}
SELECT c.country, c.gender, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"""

SHIPPING_LEAD_TIMES_SQL = f"""WITH {SILVER_CTES}
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
  count(sls_ship_dt) AS shipped_lines, avg(CAST(sls_ship_dt - sls_order_dt AS DOUBLE)) AS avg_days_to_ship,
  CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

CUSTOMER_ORDER_GAPS_SQL = f"""WITH {GOLD_CTES},
d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS purchase_days, min(d.order_date) AS first_date, max(d.order_date) AS last_date,
  (SELECT avg(CAST(gap AS DOUBLE)) FROM g WHERE g.customer_key = d.customer_key) AS mean_gap_days
FROM d GROUP BY customer_key"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""WITH {SILVER_CTES},
b AS (SELECT DISTINCT trim(sls_ord_num, ' ') AS order_id, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product
GROUP BY 1, 2 HAVING count(*) >= 20"""

CUSTOMER_MONTHLY_RUNNING_REVENUE_SQL = f"""WITH {GOLD_CTES},
m AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS month_revenue
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_key, order_month, month_revenue,
  CAST(sum(month_revenue) OVER (PARTITION BY customer_key ORDER BY order_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM m"""

DAILY_REVENUE_ROLLING_WEEK_SQL = f"""WITH {SILVER_CTES},
d AS (SELECT sls_order_dt AS order_date, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS day_revenue
      FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT order_date, day_revenue,
  CAST(sum(day_revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT)
    AS week_revenue
FROM d"""

PRODUCT_COST_CHANGES_SQL = f"""WITH {SILVER_CTES},
o AS (SELECT prd_key, prd_cost,
        row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                           prd_cost ASC NULLS FIRST) AS rn_first,
        row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                           prd_cost DESC NULLS LAST) AS rn_last
      FROM silver_products)
SELECT prd_key AS product_number, count(*) AS versions,
  max(prd_cost) FILTER (WHERE rn_first = 1) AS first_cost, max(prd_cost) FILTER (WHERE rn_last = 1) AS last_cost,
  CAST(max(prd_cost) FILTER (WHERE rn_last = 1) - max(prd_cost) FILTER (WHERE rn_first = 1) AS INTEGER) AS cost_change
FROM o GROUP BY prd_key"""

YEARLY_CATEGORY_SHARE_SQL = f"""WITH {GOLD_CTES}, {_FACT_CATEGORY},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, category, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE) END AS share
FROM y"""

SALES_WITH_VERSION_AT_ORDER_SQL = f"""WITH {SILVER_CTES}
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
  p.prd_id AS product_id, p.cat_id, p.prd_cost AS unit_cost, s.sls_quantity AS quantity, s.sls_sales AS sales_amount,
  CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT) AS margin
FROM silver_sales s LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)"""

PRICE_OUTLIER_LINES_SQL = f"""WITH {SILVER_CTES},
r AS (SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product, sls_price FROM silver_sales
      WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL),
o AS (SELECT product, sls_price, row_number() OVER (PARTITION BY product ORDER BY sls_price) AS rn,
        count(*) OVER (PARTITION BY product) AS n FROM r),
m AS (SELECT product, sls_price AS median_price FROM o WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)),
dv AS (SELECT r.product, abs(r.sls_price - m.median_price) AS dev FROM r JOIN m USING (product)),
o2 AS (SELECT product, dev, row_number() OVER (PARTITION BY product ORDER BY dev) AS rn,
         count(*) OVER (PARTITION BY product) AS n FROM dv),
d AS (SELECT product, dev AS spread FROM o2 WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT r.sls_ord_num, r.product, r.sls_price, CAST(m.median_price AS INTEGER) AS median_price,
  CAST(d.spread AS INTEGER) AS spread
FROM r JOIN m USING (product) JOIN d USING (product)
WHERE d.spread > 0 AND abs(r.sls_price - m.median_price) > 5 * d.spread"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
per AS (SELECT product_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
          CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS revenue,
          min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key),
r AS (SELECT per.*, p.product_number, p.category FROM per LEFT JOIN dim_products p ON per.product_key = p.product_key)
SELECT product_key, product_number, category, orders, lines, quantity, revenue, first_order_date, last_order_date,
  CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) END AS category_share,
  CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_key ASC) AS INTEGER)
    AS category_rank
FROM r"""

"""Declared schemas of the raw (bronze), cleaned (silver) and star (gold) tables.

Integer ids are 64-bit; every column is nullable; text is at most
``TEXT_WIDTH`` characters wide in the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_WIDTH = 50

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}

RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "silver_customers": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "silver_products": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "silver_sales": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz"
    ),
    "silver_demographics": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "silver_locations": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "silver_categories": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, cost int, "
        "line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, ship_date date, "
        "due_date date, sales_amount int, quantity int, price int"
    ),
}

# Wide tables for dashboards, published beside the star schema.
SUMMARY_SCHEMAS: dict[str, T.StructType] = {
    "customer_360": _schema(
        "customer_id bigint, customer_number string, first_name string, last_name string, country string, "
        "gender string, birthdate date, first_order_date date, last_order_date date, orders bigint, "
        "quantity bigint, revenue bigint, top_category string"
    ),
    "sales_cube": _schema(
        "grouped_by string, order_year int, category string, country string, lines bigint, orders bigint, "
        "customers bigint, quantity bigint, revenue bigint"
    ),
}

# Silver table built from each raw table.
SILVER_OF_RAW = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}

# Delivered feed files name their raw table by a file-name prefix.
FEED_PREFIXES = {
    "cust_info_": "crm_cust_info",
    "prd_info_": "crm_prd_info",
    "sales_details_": "crm_sales_details",
    "CUST_AZ12_": "erp_cust_az12",
    "LOC_A101_": "erp_loc_a101",
    "PX_CAT_G1V2_": "erp_px_cat_g1v2",
}

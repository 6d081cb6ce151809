"""The warehouse tables as DataFrame functions: six silver tables cleaned from
the raw feeds, and the gold star schema (two dimensions and one fact).

Each function is pure: it takes DataFrames and returns a lazy DataFrame.
Only the jobs in ``strata.plans.jobs`` write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF, as_of_date, as_of_timestamp, int_to_date
from strata.functions.measures import repaired_amount, repaired_price
from strata.functions.text import (
    COUNTRY_SYNONYMS,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    key_prefix_category,
    key_suffix,
    match_key,
    prefer_source,
    standardize_values,
    strip_key_prefix,
    strip_key_separators,
    strip_spaces,
    unify_synonyms,
)
from strata.operators.history import current_versions, derive_validity, keep_latest
from strata.operators.integrate import integrate_sources, lookup_attributes, lookup_surrogate_keys
from strata.operators.numbering import number_rows
from strata.schemas import RAW_SCHEMAS

# Newest record first (a NULL date counts oldest), then the remaining raw
# columns ascending with NULL first, so the choice never depends on partitioning.
CUSTOMER_RECORD_ORDER = [
    ("cst_create_date", True),
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]

# Versions of one full product key, oldest start first (NULL first), then id.
PRODUCT_VERSION_ORDER = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]

CUSTOMER_KEY_ORDER = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_KEY_ORDER = [
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "line",
]


def silver_customer_columns(as_of: str = DEFAULT_AS_OF) -> list:
    """The projection that cleans one raw customer record."""
    return [
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        as_of_timestamp(as_of).alias("dwh_create_date"),
    ]


def silver_customers(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One newest record per customer id, names stripped of spaces, marital
    status and gender decoded. Rows without an id are dropped first."""
    latest = keep_latest(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], CUSTOMER_RECORD_ORDER)
    return latest.select(*silver_customer_columns(as_of))


def product_history(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``silver_products`` with each version's raw row beside it, as
    ``raw_row``, and the delivered file it came from, if ``raw`` names one in ``source_file``."""
    versions = derive_validity(
        raw.withColumn("__full_key", match_key("prd_key")), "__full_key", "prd_start_dt",
        PRODUCT_VERSION_ORDER, out="__valid_to",
    )
    source = F.col("source_file") if "source_file" in raw.columns else F.lit(None).cast("string")
    return versions.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        key_prefix_category("prd_key").alias("cat_id"),
        key_suffix("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__valid_to").alias("prd_end_dt"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["crm_prd_info"].fields]).alias("raw_row"),
        source.alias("source_file"),
    )


def silver_products(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every product version with the key split into category id and product
    number, cost filled, line decoded and end dates rebuilt from the next
    version's start. Validity is derived on the raw full key before the split."""
    return product_history(raw, as_of).drop("raw_row", "source_file")


def silver_sales_columns(as_of: str = DEFAULT_AS_OF) -> list:
    """The projection that cleans one raw order line (no shuffle needed)."""
    return [
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    ]


def silver_sales(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines with integer dates turned into dates and amount and price
    repaired from the raw values. Drops no row."""
    return raw.select(*silver_sales_columns(as_of))


def silver_demographics(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP ids aligned with CRM keys, future birth dates cleared, gender unified."""
    return raw.select(
        strip_key_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") <= as_of_date(as_of), F.col("bdate")).alias("bdate"),
        unify_synonyms("gen", GENDER_SYNONYMS).alias("gen"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_locations(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP location ids without hyphens and standardized country names."""
    return raw.select(
        strip_key_separators("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY_SYNONYMS).alias("cntry"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_categories(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The category list unchanged, stamped with the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", as_of_timestamp(as_of).alias("dwh_create_date"))


def customer_dimension_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers joined to every matching demographics and location row, before
    numbering. Also carries the two source genders for auditing."""
    joined = integrate_sources(
        customers,
        F.col("cst_key"),
        [
            (demographics, F.col("cid"), ["bdate", "gen"]),
            (locations, F.col("cid"), ["cntry"]),
        ],
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
    )


def number_customer_rows(rows: DataFrame, **numbering) -> DataFrame:
    """Customer dimension rows with ``customer_key`` numbered 1..N by customer id."""
    keyed = number_rows(rows.select(*CUSTOMER_KEY_ORDER), CUSTOMER_KEY_ORDER, out="customer_key", **numbering)
    return keyed.select("customer_key", *CUSTOMER_KEY_ORDER)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, **numbering) -> DataFrame:
    """Customer dimension with ``customer_key`` numbered 1..N by customer id."""
    return number_customer_rows(customer_dimension_rows(customers, demographics, locations), **numbering)


def product_dimension_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before numbering."""
    current = current_versions(products, "prd_end_dt")
    enriched = lookup_attributes(current, F.col("cat_id"), categories, F.col("id"), ["cat", "subcat", "maintenance"])
    return enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame, **numbering) -> DataFrame:
    """Product dimension with ``product_key`` numbered 1..N by start date and product number."""
    return number_product_rows(product_dimension_rows(products, categories), **numbering)


def number_product_rows(rows: DataFrame, **numbering) -> DataFrame:
    """Product dimension rows with ``product_key`` numbered 1..N by start date and product number."""
    keyed = number_rows(rows, PRODUCT_KEY_ORDER, out="product_key", **numbering)
    return keyed.select(
        "product_key", "product_id", "product_number", "product_name", "category_id", "category",
        "subcategory", "maintenance", "cost", "line", "start_date",
    )


def keyed_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with dimension keys, beside their business keys
    ``sls_prd_key`` and ``sls_cust_id``. Unmatched
    lines keep a NULL key; several matches multiply the line. Each dimension
    is cut to its two join columns and broadcast when its estimated size is
    small; a large dimension joins by shuffle, with skewed keys split by
    adaptive execution."""
    joined = lookup_surrogate_keys(sales, [
        (match_key("sls_prd_key"), products, match_key("product_number"), "product_key"),
        (F.col("sls_cust_id"), customers, F.col("customer_id"), "customer_key"),
    ])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "sls_prd_key",
        "sls_cust_id",
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with dimension keys in place of business keys."""
    return keyed_sales(sales, products, customers).drop("sls_prd_key", "sls_cust_id")


def link_late_members(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``keyed_sales`` lines with the keys they still miss looked up again, for
    products and customers that arrived after their sales. Keys already there stay."""
    missing = lines.withColumnsRenamed({"product_key": "__product", "customer_key": "__customer"})
    found = lookup_surrogate_keys(missing, [
        (F.when(F.col("__product").isNull(), match_key("sls_prd_key")), products, match_key("product_number"), "product_key"),
        (F.when(F.col("__customer").isNull(), F.col("sls_cust_id")), customers, F.col("customer_id"), "customer_key"),
    ])
    return found.withColumns({
        "product_key": F.coalesce("__product", "product_key"), "customer_key": F.coalesce("__customer", "customer_key"),
    }).select(*lines.columns)

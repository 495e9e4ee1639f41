"""Schema definitions for the source feeds and the star schema built from them."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import NamedTuple


class ColumnKind(Enum):
    """Logical type of a feed column, which determines how it is parsed and cleaned."""

    TEXT = auto()
    WHOLE = auto()
    MONEY = auto()
    MOMENT = auto()
    STRICT_DATE = auto()  # string; an invalid value fails the load
    LENIENT_DATE = auto()  # string; an invalid value becomes null
    COMPACT_DATE = auto()  # yyyyMMdd integer; an invalid value becomes null

    @property
    def is_date(self) -> bool:
        return self in (
            ColumnKind.STRICT_DATE,
            ColumnKind.LENIENT_DATE,
            ColumnKind.COMPACT_DATE,
        )

    @property
    def delivered_type(self) -> str:
        return _RAW_TYPES[self]

    @property
    def staged_type(self) -> str:
        return "date" if self.is_date else self.delivered_type


_RAW_TYPES = {
    ColumnKind.TEXT: "string",
    ColumnKind.WHOLE: "bigint",
    ColumnKind.MONEY: "double",
    ColumnKind.MOMENT: "timestamp_ntz",
    ColumnKind.STRICT_DATE: "string",
    ColumnKind.LENIENT_DATE: "string",
    ColumnKind.COMPACT_DATE: "bigint",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source system extract and its target staging table."""

    name: str
    file_name: str
    table: str
    columns: Mapping[str, ColumnKind]

    @property
    def key(self) -> str:
        """The column that the source declares as its primary key but does not enforce."""
        return next(iter(self.columns))

    @property
    def delivered_types(self) -> dict[str, str]:
        return {name: kind.delivered_type for name, kind in self.columns.items()}

    @property
    def staged_types(self) -> dict[str, str]:
        return {name: kind.staged_type for name, kind in self.columns.items()}

    @property
    def date_columns(self) -> list[str]:
        return [name for name, kind in self.columns.items() if kind.is_date]

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        return [name for name, kind in self.columns.items() if kind in kinds]


CUSTOMERS = Feed(
    name="cust_info",
    file_name="cust_info.csv",
    table="crm_customer_info",
    columns={
        "cst_id": ColumnKind.WHOLE,
        "cst_key": ColumnKind.TEXT,
        "cst_firstname": ColumnKind.TEXT,
        "cst_lastname": ColumnKind.TEXT,
        "cst_marital_status": ColumnKind.TEXT,
        "cst_gndr": ColumnKind.TEXT,
        "cst_create_date": ColumnKind.STRICT_DATE,
    },
)
PRODUCTS = Feed(
    name="prd_info",
    file_name="prd_info.csv",
    table="crm_product_info",
    columns={
        "prd_id": ColumnKind.WHOLE,
        "prd_key": ColumnKind.TEXT,
        "prd_nm": ColumnKind.TEXT,
        "prd_cost": ColumnKind.MONEY,
        "prd_line": ColumnKind.TEXT,
        "prd_start_dt": ColumnKind.STRICT_DATE,
        "prd_end_dt": ColumnKind.STRICT_DATE,
    },
)
SALES = Feed(
    name="sales_details",
    file_name="sales_details.csv",
    table="crm_sales_details",
    columns={
        "sls_ord_num": ColumnKind.TEXT,
        "sls_prd_key": ColumnKind.TEXT,
        "sls_cust_id": ColumnKind.WHOLE,
        "sls_order_dt": ColumnKind.COMPACT_DATE,
        "sls_ship_dt": ColumnKind.COMPACT_DATE,
        "sls_due_dt": ColumnKind.COMPACT_DATE,
        "sls_sales": ColumnKind.MONEY,
        "sls_quantity": ColumnKind.WHOLE,
        "sls_price": ColumnKind.MONEY,
    },
)
DEMOGRAPHICS = Feed(
    name="cust_az12",
    file_name="CUST_AZ12.csv",
    table="erp_customer_demographics",
    columns={
        "cid": ColumnKind.TEXT,
        "bdate": ColumnKind.LENIENT_DATE,
        "gen": ColumnKind.TEXT,
    },
)
LOCATIONS = Feed(
    name="loc_a101",
    file_name="LOC_A101.csv",
    table="erp_customer_location",
    columns={"cid": ColumnKind.TEXT, "cntry": ColumnKind.TEXT},
)
CATEGORIES = Feed(
    name="px_cat_g1v2",
    file_name="PX_CAT_G1V2.csv",
    table="erp_product_categories",
    columns={
        "id": ColumnKind.TEXT,
        "cat": ColumnKind.TEXT,
        "subcat": ColumnKind.TEXT,
        "maintenance": ColumnKind.TEXT,
    },
)
COUNTRY_CODES = Feed(
    name="country_codes",
    file_name="country_codes.csv",
    table="country_codes",
    columns={"code": ColumnKind.TEXT, "name": ColumnKind.TEXT},
)

CRM_FEEDS = (CUSTOMERS, PRODUCTS, SALES)
ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
FEEDS = CRM_FEEDS + ERP_FEEDS


def _make_update_feed(feed: Feed, name: str) -> Feed:
    """Define an incremental feed of full records, each with an update id and extraction timestamp."""
    columns = {
        "update_id": ColumnKind.WHOLE,
        "extracted_at": ColumnKind.MOMENT,
        **feed.columns,
    }
    return Feed(
        name=name, file_name=f"{name}.csv", table=f"crm_{name}", columns=columns
    )


NEXT_PRODUCTS = replace(PRODUCTS, name="prd_info_next", file_name="prd_info_next.csv")
CUSTOMER_UPDATES = _make_update_feed(CUSTOMERS, "cust_info_updates")
SALES_UPDATES = _make_update_feed(SALES, "sales_updates")

# Lineage of the star schema: staging column -> warehouse column, in warehouse column order.
CUSTOMER_LINEAGE = {
    "cst_id": "customer_id",
    "cst_key": "customer_key",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_gndr": "gender",
    "cst_marital_status": "marital_status",
    "bdate": "birth_date",
    "cntry": "country",
    "cst_create_date": "create_date",
}
PRODUCT_LINEAGE = {
    "prd_id": "product_id",
    "prd_key": "product_key",
    "prd_nm": "product_name",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance_required",
    "prd_start_dt": "start_date",
    "prd_end_dt": "end_date",
}
SALES_LINEAGE = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_key",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "unit_price",
}
FACT_COLUMNS = tuple(SALES_LINEAGE.values())


def _warehouse_types(lineage: Mapping[str, str]) -> dict[str, str]:
    staged_types = {
        name: sql_type for feed in FEEDS for name, sql_type in feed.staged_types.items()
    }
    return {column: staged_types[source] for source, column in lineage.items()}


STAR_TABLES = {
    "dim_customers": _warehouse_types(CUSTOMER_LINEAGE),
    "dim_products": _warehouse_types(PRODUCT_LINEAGE),
    "fact_sales": _warehouse_types(SALES_LINEAGE),
}


class Partitioning(NamedTuple):
    """A table's partition column and the SQL expression that computes its integer value."""

    column: str
    value: str


UNDATED_MONTH = 0
BY_ORDER_MONTH = Partitioning(
    "_order_month",
    f"coalesce(year(order_date) * 100 + month(order_date), {UNDATED_MONTH})",
)

# Tables partitioned by month or day, regardless of which job writes them.
PARTITIONINGS = {
    "fact_sales": BY_ORDER_MONTH,
    "new_customer_events": Partitioning("_day", "unix_date(to_date(extracted_at))"),
    "new_customer_sales": Partitioning("_day", "unix_date(to_date(sale_at))"),
}

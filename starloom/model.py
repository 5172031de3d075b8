"""Declarations of the sales star: feed layouts, landing types and target tables.

A feed line binds fields by position in the order declared here; the header
line of a delivered file is never matched against these names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One declared column of a landing table.

    kind is ``text`` (VARCHAR(width)), ``int`` (32-bit INTEGER),
    ``decimal`` (NUMERIC(precision, scale)) or ``date``.
    """

    name: str
    kind: str
    width: int | None = None
    precision: int | None = None
    scale: int | None = None
    required: bool = False

    @property
    def spark_type(self) -> str:
        return {
            "text": "string",
            "int": "int",
            "decimal": f"decimal({self.precision},{self.scale})",
            "date": "date",
        }[self.kind]


@dataclass(frozen=True)
class FeedSpec:
    """A delivered feed: its stored-line table and its landing declaration."""

    feed: str          # value of feed_files.feed
    table: str         # stored-line table name
    fields: tuple[Field, ...]
    key: str           # landing primary key

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


COUNTRY = FeedSpec("country", "country_feed", (
    Field("country_code", "text", width=10, required=True),
    Field("country_name", "text", width=100, required=True),
    Field("region", "text", width=100),
), key="country_code")

CUSTOMER = FeedSpec("customer", "customer_feed", (
    Field("customer_id", "text", width=10, required=True),
    Field("customer_name", "text", width=100, required=True),
    Field("country_code", "text", width=5),
    Field("customer_type", "text", width=50),
), key="customer_id")

PRODUCT = FeedSpec("product", "product_feed", (
    Field("product_id", "text", width=10, required=True),
    Field("product_name", "text", width=100, required=True),
    Field("category", "text", width=50),
    Field("standard_price", "decimal", precision=10, scale=2),
), key="product_id")

SALES = FeedSpec("sales_transactions", "sales_feed", (
    Field("transaction_id", "int", required=True),
    Field("transaction_date", "date", required=True),
    Field("customer_id", "text", width=10, required=True),
    Field("product_id", "text", width=10, required=True),
    Field("quantity", "int", required=True),
    Field("unit_price", "decimal", precision=10, scale=2, required=True),
    Field("total_amount", "decimal", precision=10, scale=2, required=True),
    Field("payment_mode", "text", width=20),
), key="transaction_id")

FEEDS = (COUNTRY, CUSTOMER, PRODUCT, SALES)
DIMENSION_FEEDS = (COUNTRY, CUSTOMER, PRODUCT)


@dataclass(frozen=True)
class TableSpec:
    """A target table of the star: surrogate key, natural key, attributes."""

    name: str
    surrogate_key: str
    natural_key: str
    attributes: tuple[str, ...]
    types: dict
    step_full: str         # step name in the full-load package
    step_merge: str        # step name in the incremental package

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.natural_key, *self.attributes]


COUNTRY_DIM = TableSpec(
    "country_dim", "country_key", "country_code", ("country_name", "region"),
    {"country_key": "bigint", "country_code": "string", "country_name": "string",
     "region": "string"},
    "load_country_dim", "merge_country_dim")

CUSTOMER_DIM = TableSpec(
    "customer_dim", "customer_key", "customer_id",
    ("customer_name", "country_code", "customer_type"),
    {"customer_key": "bigint", "customer_id": "string", "customer_name": "string",
     "country_code": "string", "customer_type": "string"},
    "load_customer_dim", "merge_customer_dim")

PRODUCT_DIM = TableSpec(
    "product_dim", "product_key", "product_id",
    ("product_name", "category", "standard_price"),
    {"product_key": "bigint", "product_id": "string", "product_name": "string",
     "category": "string", "standard_price": "decimal(12,2)"},
    "load_product_dim", "merge_product_dim")

SALES_FACT = TableSpec(
    "sales_transactions_fact", "sales_trans_key", "transaction_id",
    ("transaction_date", "customer_id", "product_id", "quantity", "unit_price",
     "total_amount", "payment_mode", "country_key", "customer_key", "product_key"),
    {"sales_trans_key": "bigint", "transaction_id": "int", "transaction_date": "date",
     "customer_id": "string", "product_id": "string", "quantity": "int",
     "unit_price": "decimal(12,2)", "total_amount": "decimal(12,2)",
     "payment_mode": "string", "country_key": "bigint", "customer_key": "bigint",
     "product_key": "bigint"},
    "load_sales_transaction_fact", "merge_sales_transaction_fact")

DIMENSIONS = (COUNTRY_DIM, CUSTOMER_DIM, PRODUCT_DIM)

# Package-qualified step names written to the error log.
FULL_LOAD_PACKAGE = "PKG_FULL_LOAD"
INCREMENTAL_PACKAGE = "PKG_INCREMENTAL_LOAD"

# PostgreSQL-compatible SQLSTATE codes the loader reports.
BAD_FIELD_COUNT = "22P04"
TOO_LONG = "22001"
OUT_OF_RANGE = "22003"
BAD_TEXT = "22P02"
BAD_DATE_FORMAT = "22007"
BAD_DATE_VALUE = "22008"
NOT_NULL = "23502"
DUPLICATE_KEY = "23505"
ORPHAN = "23503"
MERGE_CARDINALITY = "21000"

"""Resolving staged sales to the star's surrogate keys.

A sale keeps its place in the fact only when, by exact equality, its customer
is in the same batch's staged customers (which gives the sale its country
code), that code is in the country dimension, and its customer and product
ids are in their dimensions.  Unmatched sales are dropped, as the inner joins
of the original load do (the merge history names why).

No join is hinted.  Adaptive execution measures each side at runtime and
broadcasts only a side under the broadcast threshold, falling back to a
sort-merge join otherwise, and splits the skewed partition of a hot key
(the house account) when it does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SALE_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id",
                "quantity", "unit_price", "total_amount", "payment_mode"]


def join_staged_customer(sales: DataFrame, staged_customers: DataFrame,
                         on: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Add the staged customer's country_code and ``carry`` columns; sales with no
    staged customer drop."""
    cust = staged_customers.select(*on, "customer_id", "country_code", *carry)
    return sales.join(cust, [*on, "customer_id"], "inner")


def lookup_surrogate_key(df: DataFrame, dim: DataFrame, natural_key: str,
                         surrogate_key: str, on: Sequence[str] = ()) -> DataFrame:
    """Add a dimension's surrogate key by natural key; unmatched rows drop."""
    return df.join(dim.select(*on, natural_key, surrogate_key), [*on, natural_key], "inner")


def lookup_country_key(df: DataFrame, country_dim: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Second hop: from the staged customer's country_code to country_key."""
    return lookup_surrogate_key(df, country_dim, "country_code", "country_key", on)


def resolve_sales(sales: DataFrame, staged_customers: DataFrame, country_dim: DataFrame,
                  customer_dim: DataFrame, product_dim: DataFrame,
                  on: Sequence[str] = (), keep: Sequence[str] = (),
                  dims_on: Sequence[str] = ()) -> DataFrame:
    """The eight sale columns, the country_code used and the three keys.

    The staged customers get their country and customer keys first, so the
    sales take part in two joins only: with those customers and with products.

    ``on`` are extra equality columns between sales and staged customers
    (batch_id when several batches resolve at once); ``keep`` are extra sales
    columns carried through.  ``dims_on`` are those of ``on`` that the dimensions have
    too (when each batch meets its own version of them).
    """
    customers = lookup_country_key(staged_customers.select(*on, "customer_id", "country_code"),
                                   country_dim, dims_on)
    customers = lookup_surrogate_key(customers, customer_dim, "customer_id", "customer_key", dims_on)
    x = join_staged_customer(sales.select(*on, *keep, *SALE_COLUMNS), customers, on,
                             carry=["country_key", "customer_key"])
    x = lookup_surrogate_key(x, product_dim, "product_id", "product_key", dims_on)
    return x.select(*on, *keep, *SALE_COLUMNS, "country_code",
                    "country_key", "customer_key", "product_key")


def resolve_within_batch(sales: DataFrame, staged_customers: DataFrame,
                         staged_countries: DataFrame, staged_products: DataFrame,
                         on: Sequence[str] = ()) -> DataFrame:
    """Sales resolved against one batch's own staging, as a fact load of that
    batch sees them: the staged customer (giving the country code), that code
    among the staged countries, and the product among the staged products."""
    x = join_staged_customer(sales, staged_customers, on)
    x = x.join(staged_countries.select(*on, "country_code").distinct(),
               [*on, "country_code"], "left_semi")
    return x.join(staged_products.select(*on, "product_id").distinct(),
                  [*on, "product_id"], "left_semi")

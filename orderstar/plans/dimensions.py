"""Dimension loads: insert the members the sales carry and the dimension lacks.

A dimension member is an exact combination of attributes (text compares byte
for byte, NULL equals NULL).  Its ``hash_key`` is a digest of the ordered
attributes, so a rerun recognises every member it inserted before and
inserts nothing; an existing member's key and attributes never change.  New
members get keys above the largest existing key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.calendar import date_parts
from orderstar.functions.text import fill_unknown, split_product_key
from orderstar.operators.keys import assign_keys, max_key, member_hash, new_members


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension derives its members from the sales rows."""

    name: str
    key: str
    attributes: list[str]
    identity: list[str]
    derived: dict = field(default_factory=dict)
    active_flag: bool = True

    @property
    def columns(self) -> list[str]:
        flag = ["is_active"] if self.active_flag else []
        return [self.key, *self.attributes, *flag, "hash_key"]


def _product_parts() -> dict:
    return split_product_key(F.col("mobile_key"))


DIMENSIONS = {
    "region_dim": DimensionSpec("region_dim", "region_id_pk", ["country", "region"],
                                ["country", "region"]),
    "product_dim": DimensionSpec("product_dim", "product_id_pk",
                                 ["mobile_key", "brand", "model", "color", "memory", "hdd"],
                                 ["mobile_key"]),
    "promo_code_dim": DimensionSpec("promo_code_dim", "promo_code_id_pk",
                                    ["promo_code", "country", "region"],
                                    ["promo_code", "country", "region"]),
    "customer_dim": DimensionSpec("customer_dim", "customer_id_pk",
                                  ["customer_name", "contact_no", "shipping_address",
                                   "country", "region"],
                                  ["customer_name", "contact_no", "shipping_address",
                                   "country", "region"]),
    "payment_dim": DimensionSpec("payment_dim", "payment_id_pk",
                                 ["payment_method", "payment_provider", "country", "region"],
                                 ["payment_method", "payment_provider", "country", "region"]),
    "date_dim": DimensionSpec("date_dim", "date_id_pk",
                              ["order_dt", "order_year", "order_month", "order_quarter",
                               "order_day", "order_dayofweek", "order_dayname",
                               "order_dayofmonth", "order_weekday"],
                              ["order_dt"], active_flag=False),
}


def promo_code(c: Column | None = None) -> Column:
    """The promotion member code: the raw code, or 'NA' for none."""
    return fill_unknown(c if c is not None else F.col("promotion_code"))


def candidate_members(sales: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct identities of ``spec`` found in the curated rows.

    Distinct runs as an aggregate, combined map-side before the shuffle.
    """
    if spec.name == "promo_code_dim":
        ids = sales.select(promo_code().alias("promo_code"), "country", "region")
    elif spec.name == "date_dim":
        return calendar(sales)
    else:
        ids = sales.select(*spec.identity)
    members = ids.distinct()
    if spec.name == "product_dim":
        members = members.select("mobile_key", *[v.alias(k) for k, v in _product_parts().items()])
    return members


def date_bounds(sales: DataFrame) -> DataFrame:
    """Smallest and largest non-NULL order date, as one row."""
    return sales.agg(F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi``; no rows when there is no date.

    The spine grows with the date range, not with the number of orders.
    """
    return (bounds.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("order_dt")))


def day_counter(sales: DataFrame) -> DataFrame:
    """Each day of the sales' range numbered from 1, across year ends."""
    bounds = date_bounds(sales).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_dt"), "lo")
    return days.select("order_dt", (F.datediff("order_dt", "lo") + 1).cast("int").alias("day_counter"))


def calendar(sales: DataFrame) -> DataFrame:
    """Gap-free days of the sales with their calendar attributes."""
    days = date_spine(date_bounds(sales))
    return days.select("order_dt", *[v.alias(k) for k, v in date_parts(F.col("order_dt")).items()])


def with_hash(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    return members.withColumn("hash_key", member_hash(*spec.identity))


def conform_existing(existing: DataFrame | None, spec: DimensionSpec) -> DataFrame | None:
    """An existing dimension in this layout, digests filled in where absent."""
    if existing is None:
        return None
    if "hash_key" not in existing.columns:
        existing = with_hash(existing, spec)
    if spec.active_flag and "is_active" not in existing.columns:
        existing = existing.withColumn("is_active", F.lit("Y"))
    return existing.select(*spec.columns)


def new_dimension_rows(sales: DataFrame, spec: DimensionSpec,
                       existing: DataFrame | None = None) -> DataFrame:
    """Members of ``sales`` missing from ``existing``, keyed above its largest key."""
    existing = conform_existing(existing, spec)
    fresh = new_members(with_hash(candidate_members(sales, spec), spec), existing)
    if spec.active_flag:
        fresh = fresh.withColumn("is_active", F.lit("Y"))
    keyed = assign_keys(fresh, spec.key, max_key(existing, spec.key) + 1)
    return keyed.select(*spec.columns)


def load_dimension(sales: DataFrame, spec: DimensionSpec,
                   existing: DataFrame | None = None) -> DataFrame:
    """The whole dimension after inserting the new members (not written)."""
    new_rows = new_dimension_rows(sales, spec, existing)
    existing = conform_existing(existing, spec)
    return new_rows if existing is None else existing.unionByName(new_rows)

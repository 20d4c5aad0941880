"""The sales fact, its legacy variant, key checks and reconciliation.

The fact holds one row per dated curated row, with the surrogate key of the
one matching member of each dimension.  Lookups compare every identifying
attribute and treat NULL as equal to NULL, so no order is lost or
multiplied.  Dimensions are read back from their Parquet files, so the
planner knows their real size: a small one is broadcast, a large one
(customers grow with the feeds) joins by shuffle, where adaptive execution
splits a skewed customer's partition.  Nothing forces a broadcast here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.plans.dimensions import DIMENSIONS, promo_code
from orderstar.schemas import FACT_COLUMNS

# Fact column -> (dimension, lookup attributes on the sales side, on the dimension side)
LOOKUPS = {
    "date_id_fk": ("date_dim", ["order_dt"], ["order_dt"]),
    "region_id_fk": ("region_dim", ["country", "region"], ["country", "region"]),
    "customer_id_fk": ("customer_dim",
                       ["customer_name", "contact_no", "shipping_address", "country", "region"],
                       ["customer_name", "contact_no", "shipping_address", "country", "region"]),
    "payment_id_fk": ("payment_dim",
                      ["payment_method", "payment_provider", "country", "region"],
                      ["payment_method", "payment_provider", "country", "region"]),
    "product_id_fk": ("product_dim", ["mobile_key"], ["mobile_key"]),
    "promo_code_id_fk": ("promo_code_dim", ["_promo_code", "country", "region"],
                         ["promo_code", "country", "region"]),
}

# The original load's lookups: plain equality, customers by three attributes,
# promotions by the raw code (so orders without a code find nothing).  Customers come
# last, because namesakes multiply the orders that the other lookups leave.
LEGACY_LOOKUPS = {
    "date_id_fk": ("date_dim", ["order_dt"], ["order_dt"]),
    "payment_id_fk": ("payment_dim",
                      ["payment_method", "payment_provider", "country", "region"],
                      ["payment_method", "payment_provider", "country", "region"]),
    "product_id_fk": ("product_dim", ["mobile_key"], ["mobile_key"]),
    "promo_code_id_fk": ("promo_code_dim", ["promotion_code", "country", "region"],
                         ["promo_code", "country", "region"]),
    "region_id_fk": ("region_dim", ["country", "region"], ["country", "region"]),
    "customer_id_fk": ("customer_dim", ["customer_name", "region", "country"],
                       ["customer_name", "region", "country"]),
}


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame], lookups: dict,
                 null_safe: bool = True) -> DataFrame:
    """Chain of inner joins that fetches one surrogate key per lookup.

    Null-safe lookups give each row one key, the smallest of equal members, so a
    member stored twice does not repeat orders.  The others keep every match.
    """
    out = rows
    for fk, (dim_name, left_cols, right_cols) in lookups.items():
        spec = DIMENSIONS[dim_name]
        dim = dims[dim_name].select(
            F.col(spec.key).alias(fk), *[F.col(c).alias(f"_r_{c}") for c in right_cols])
        if null_safe:
            dim = dim.groupBy(*[f"_r_{c}" for c in right_cols]).agg(F.min(fk).alias(fk))
        conds = [(out[lc].eqNullSafe(dim[f"_r_{rc}"]) if null_safe else out[lc] == dim[f"_r_{rc}"])
                 for lc, rc in zip(left_cols, right_cols)]
        out = out.join(dim, reduce(lambda a, b: a & b, conds), "inner") \
                 .drop(*[f"_r_{rc}" for rc in right_cols])
    return out


def _fact_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "order_id_pk", F.col("order_id").alias("order_code"),
        *[c for c in FACT_COLUMNS[2:]])


def with_fact_key(sales: DataFrame) -> DataFrame:
    """Give each sales row a unique ``order_id_pk``.

    The id is taken per partition (partition number in the high bits), so it
    is unique without gathering rows; its values are not meant to be dense.
    """
    return sales.withColumn("order_id_pk", F.monotonically_increasing_id() + 1)


def sales_fact(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per dated curated row, keyed to the six dimensions."""
    rows = with_fact_key(sales.filter(F.col("order_dt").isNotNull())) \
        .withColumn("_promo_code", promo_code())
    return _fact_rows(resolve_keys(rows, dims, LOOKUPS))


def legacy_sales_fact(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The original fact load's lookups, for comparison with old reports.

    Orders without a promotion code are dropped and namesake customers
    multiply orders; every NULL lookup attribute drops the order.
    """
    rows = with_fact_key(curated)
    out = resolve_keys(rows, dims, LEGACY_LOOKUPS, null_safe=False)
    # Several customer matches share one source row: key each output row anew.
    return _fact_rows(out.drop("order_id_pk").withColumn(
        "order_id_pk", F.monotonically_increasing_id() + 1))


def check_star_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Bad primary keys per table and orphaned foreign keys per fact column.

    ``pk_<table>`` counts rows whose key is NULL or repeated; ``fk_<column>``
    counts fact rows whose key is NULL or missing from its dimension.
    """
    checks = []
    tables = {name: (df, DIMENSIONS[name].key) for name, df in dims.items() if name in DIMENSIONS}
    tables["sales_fact"] = (fact, "order_id_pk")
    for name in ["region_dim", "product_dim", "promo_code_dim", "customer_dim",
                 "payment_dim", "date_dim", "sales_fact"]:
        df, key = tables[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                     F.lit(0)).cast("bigint").alias("bad_rows"))
        checks.append(bad.select(F.lit(f"pk_{name}").alias("check_name"), "bad_rows"))
    # One pass over the fact serves all small dimensions.  Customers have their own, so that
    # a join too large to broadcast shuffles no other column.
    for fks in [fk for fk in LOOKUPS if fk != "customer_id_fk"], ["customer_id_fk"]:
        found = fact.select(*fks)
        for fk in fks:
            dim_name = LOOKUPS[fk][0]
            keys = dims[dim_name].select(F.col(DIMENSIONS[dim_name].key).alias(fk)).distinct()
            found = found.join(keys.withColumn(f"_{fk}", F.lit(True)), fk, "left")
        bad = found.agg(*[F.count_if(F.col(f"_{fk}").isNull()).alias(f"fk_{fk}") for fk in fks])
        checks.append(bad.unpivot([], bad.columns, "check_name", "bad_rows"))
    return reduce(DataFrame.unionByName, checks)


def fact_curated_reconciliation(curated: DataFrame, fact: DataFrame,
                                region_dim: DataFrame) -> DataFrame:
    """Per country: curated rows and dollars against the fact's, and undated rows."""
    cur = curated.groupBy("country").agg(
        F.count(F.lit(1)).alias("curated_rows"),
        F.sum("us_total_order_amt").cast("decimal(38,8)").alias("curated_usd"),
        F.count(F.when(F.col("order_dt").isNull(), 1)).alias("null_date_rows"),
        F.sum(F.when(F.col("order_dt").isNotNull(), F.col("us_total_order_amt")))
         .cast("decimal(38,8)").alias("_dated_usd"))
    regions = region_dim.select(F.col("region_id_pk").alias("region_id_fk"), "country")
    fct = (fact.join(regions, "region_id_fk")
           .groupBy("country").agg(F.count(F.lit(1)).alias("fact_rows"),
                                   F.sum("us_total_order_amt").cast("decimal(38,8)").alias("fact_usd")))
    out = cur.join(fct, "country", "left").fillna(0, ["fact_rows"])
    balanced = ((F.col("fact_rows") == F.col("curated_rows") - F.col("null_date_rows"))
                & F.coalesce(F.col("fact_usd") == F.col("_dated_usd"),
                             F.col("fact_usd").isNull() & F.col("_dated_usd").isNull()))
    return out.select("country", "curated_rows", "curated_usd", "null_date_rows",
                      F.col("fact_rows").cast("bigint"), "fact_usd", balanced.alias("balanced"))

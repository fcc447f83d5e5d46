"""Audit rows and join keys that would cause silent row loss or fan-out in the train set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import all_not_null, quoted, sum_or_zero
from pricewright.operators.catalog import with_sku_key
from pricewright.operators.daily import drop_null_keys, with_calendar
from pricewright.operators.features import DIMENSION_KEYS
from pricewright.operators.joins import lookup_join, union_all
from pricewright.operators.lookups import sku_lifetimes, group_by_non_null_key
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import COST_KEY, payload_columns

# Rule names and failure conditions, in reporting order. A null result is not a violation.
PURCHASE_VALIDATION_RULES = {
    "null_key": "dates IS NULL OR sku IS NULL",
    "null_user": "user_id IS NULL",
    "no_price": "price IS NULL",
    "price_not_positive": "price <= 0",
    "unknown_sku": "sku IS NOT NULL AND in_catalog IS NULL",
    "before_creation": "dates < creation_date",
    "after_expiration": "dates > expiration_date",
}

_COVERAGE_COLUMNS = {
    "sku_catalog": "with_catalog",
    "competitor_prices": "with_competitors",
    "promo_weeks": "with_promo",
    "sales_plan": "with_plan",
    "wholesale_costs": "with_wholesale",
}


def validate_purchases(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return purchases that would be dropped or distort the features, with all their violations.

    Writes all rows to `checked_purchases` in one pass, partitioned into `status=quarantined` and
    `status=valid`.
    """
    inputs = Inputs(spark, source)
    purchases = inputs["purchases"]
    known_skus = sku_lifetimes(inputs["sku_catalog"]).withColumn(
        "in_catalog", F.lit(True)
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', '')"
        for name, condition in PURCHASE_VALIDATION_RULES.items()
    )
    checked = (
        lookup_join(purchases, known_skus, ["sku"])
        .withColumn("problems", F.expr(f"array_remove(array({violations_sql}), '')"))
        .select(*map(quoted, purchases.columns), "problems")
        .withColumn("status", F.expr("IF(size(problems) > 0, 'quarantined', 'valid')"))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/checked_purchases"
    quarantined = save_table(checked, path, partition_by=["status"]).where(
        "status = 'quarantined'"
    )
    return quarantined.select("dates", "sku", "user_id", "price", "problems")


def join_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate and null join keys in the five dimension tables.

    `variant_count` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    inputs = Inputs(spark, source)
    audit = union_all(
        _find_duplicate_or_null_keys(with_sku_key(inputs[name]), name)
        for name in DIMENSION_KEYS
    )
    return audit.select(
        "table_name", *COST_KEY, "has_null_key", "row_count", "variant_count"
    )


def train_set_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report by month how many SKU-days match each dimension and how many train rows they produce.

    Only match counts are joined, so this stays cheap even when the train set's joins would fan out.
    """
    inputs = Inputs(spark, source)
    # A bitmask with one bit per day of the month counts distinct days in the same aggregation.
    selling_days = F.expr("bit_count(bit_or(shiftleft(1L, day_num))) AS days")
    periods = (
        with_calendar(drop_null_keys(inputs["purchases"]))
        .groupBy(COST_KEY)
        .agg(selling_days)
    )
    for name, key in reversed(DIMENSION_KEYS.items()):
        match_counts = group_by_non_null_key(with_sku_key(inputs[name]), key).agg(
            F.count("*").alias(name)
        )
        periods = periods.join(match_counts, key, "left")
    rows_per_day = " * ".join(f"coalesce({name}, 1)" for name in DIMENSION_KEYS)
    covered_days = (
        sum_or_zero("days", all_not_null(name)).alias(column)
        for name, column in _COVERAGE_COLUMNS.items()
    )
    return periods.groupBy("year_num", "month_num").agg(
        F.sum("days").alias("sku_days"),
        *covered_days,
        F.expr(f"sum(days * {rows_per_day}) AS train_rows"),
    )


def _find_duplicate_or_null_keys(df: DataFrame, table: str) -> DataFrame:
    key = DIMENSION_KEYS[table]
    payload = map(quoted, payload_columns(df, key))
    variants = df.groupBy(*key, *payload).agg(F.count("*").alias("_copies"))
    return (
        variants.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count"))
        .withColumns({"table_name": F.lit(table), "has_null_key": ~all_not_null(*key)})
        .where("row_count > 1 OR has_null_key")
    )

"""Convert the source systems' CSV exports into typed tables for downstream jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.concurrency import side_by_side
from pricewright.functions.columns import literal_array, quoted
from pricewright.operators.catalog import with_sku_key
from pricewright.operators.joins import union_all
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import FEATURE_INPUTS


def land_source_exports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    date_format: str | None = None,
) -> DataFrame:
    """Write the six CSV exports as typed Parquet tables under `landed` and return control totals.

    Columns are resolved by name, and dates are parsed with `date_format` (ISO by default). A
    missing column or an unparseable date fails the job. The totals, one row per table and SKU, are
    computed from the written tables for reconciliation against the source systems.
    """
    inputs = Inputs(spark, source, date_format)
    folder = resolve_output_folder(spark, output_dir)
    inputs.open(*FEATURE_INPUTS)

    def land_table(table: str) -> DataFrame:
        landed_df = save_table(inputs[table], f"{folder}/landed/{table}")
        header = literal_array(inputs.as_given(table).columns, "string").alias("header")
        totals = _control_totals(with_sku_key(landed_df))
        return totals.select(
            F.lit(table).alias("table_name"), "sku", header, *totals.columns[1:]
        )

    return union_all(
        side_by_side(spark, (partial(land_table, table) for table in FEATURE_INPUTS))
    )


def _control_totals(df: DataFrame) -> DataFrame:
    def get_columns_by_type(data_type: str, *extra_cols: str) -> list[Column]:
        names = [
            name
            for name, dtype in df.dtypes
            if dtype == data_type or name in extra_cols
        ]
        return [F.col(quoted(name)) for name in names] or [F.lit(None).cast(data_type)]

    def col_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(data_type)

    dates = F.array(get_columns_by_type("date"))
    amounts = F.array_compact(
        F.array(*map(F.sum, get_columns_by_type("double", "plan_units")))
    )
    amount_sum = F.aggregate(amounts, F.lit(0.0), lambda total, amount: total + amount)
    return df.groupBy("sku").agg(
        F.count("*").alias("row_count"),
        sum(F.count_if(F.isnull(quoted(name))) for name in df.columns).alias(
            "null_cells"
        ),
        F.min(F.array_min(dates)).alias("first_day"),
        F.max(F.array_max(dates)).alias("last_day"),
        F.when(F.array_size(amounts) > 0, amount_sum).alias("amount_sum"),
        F.unix_micros(F.max(col_or_null("loaded_at", "timestamp"))).alias(
            "last_load_micros"
        ),
        F.sort_array(F.collect_set(col_or_null("vendor", "string"))).alias("vendors"),
    )

"""CSV exports for tools outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.daily import daily_demand
from pricewright.operators.ordering import with_row_number_across_files
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import DAY_KEY


def export_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    table: str = "purchases",
    source_spelling: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Write an input table under `exports` as CSV with a header, and return the data read back.

    The round trip is lossless: it preserves microseconds, line breaks, and empty strings as
    distinct from null. `source_spelling` uses the column names `SKU`, `user`, `year` and `month`.
    """
    df = Inputs(spark, source)[table]
    folder = resolve_output_folder(spark, output_dir)
    path = f"{folder}/exports/{table}"
    return save_table(
        df, path, "csv", source_spelling=source_spelling, date_format=date_format
    )


def export_daily_demand_sorted(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export daily demand and mean price as CSV, ordered by day and SKU.

    Rows are globally sorted across the `daily_demand` files in filename order. Returns the data
    read back, with each row's number in the export.
    """
    sorted_df = daily_demand(Inputs(spark, source)["purchases"]).orderBy(DAY_KEY)
    saved_df = save_table(
        sorted_df, f"{resolve_output_folder(spark, output_dir)}/daily_demand", "csv"
    )
    return with_row_number_across_files(saved_df, DAY_KEY, "row_no")

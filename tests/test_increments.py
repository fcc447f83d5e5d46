"""Tests for repeated, out-of-order and interrupted incremental loads."""

import pytest
from pricewright.operators.increments import (
    split_by_time,
)
from pricewright.plans.upkeep.tables import refresh_train_set
from pricewright.plans.upkeep.till_files import (
    ingest_purchase_files,
    merge_purchase_files,
)
from pricewright.sources.inputs import Inputs
from pricewright.sources.till_files import parse_till_files
from tests import shop
from tests.helpers import assert_same_rows, run_sql_definition, collect_rows

# Synthetic CSV lines for the header `dates,SKU,user,price,SKU`. Most are deliberately malformed.
EXPECTED_LINE_STATUSES = {
    "2019-12-01,-9223372036854775808,007,-0.5,x": "ok",
    '"2020-02-29","1","","NaN",""""': "ok",
    "NaN,NaN,NaN,NaN,": "ok",
    '2019-12-01,1,1,1,"' + '""a,' * 50_000 + '"': "ok",
    "2019-12-01,1,1,1": "field_count",
    "2019-12-01,1,1,1,x,y": "field_count",
    '2019-12-01,1,1,1,"open': "field_count",
    '2019-12-01,1,1,1,"a"b': "field_count",
    '2019-12-01,1,1,1,a"b': "field_count",
    " ": "field_count",
    "2019-02-29,oops,1,1,": "bad_date",
    "2019-12-1,1,1,1,": "bad_date",
    "2019-12-01 ,1,1,1,": "bad_date",
    "dates,SKU,user,price,SKU": "bad_date",
    "2019-12-01,9223372036854775808,1,1,": "bad_number",
    "2019-12-01,+1,1,1,": "bad_number",
    "2019-12-01,1, 1,1,": "bad_number",
    "2019-12-01,1,1.0,1,": "bad_number",
    "2019-12-01,1,1,1e3,": "bad_number",
    "2019-12-01,1,1,.5,": "bad_number",
    "2019-12-01,1,1,nan,": "bad_number",
}


def test_parser_assigns_status_to_each_line(spark):
    text = "\n".join(["dates,SKU,user,price,SKU", *EXPECTED_LINE_STATUSES])
    raw_files = spark.createDataFrame(
        [("f", text)], "file_name string, csv_text string"
    )
    lines = parse_till_files(raw_files).orderBy("line_no").collect()
    assert [line.verdict for line in lines] == list(EXPECTED_LINE_STATUSES.values())
    assert lines[0][1:] == (2, "ok", shop.day("2019-12-01"), -(2**63), 7, -0.5, None)
    assert lines[-1].raw_line == list(EXPECTED_LINE_STATUSES)[-1]


def test_file_ingestion_is_idempotent(spark, shop_dir, messy_shop_dir, tmp_path):
    for source in (shop_dir, messy_shop_dir, messy_shop_dir):
        lines = ingest_purchase_files(spark, source, str(tmp_path))
    assert_same_rows(lines, run_sql_definition(messy_shop_dir, "till_line_verdicts"))


def test_time_slices_cover_every_row_once(spark, messy_shop_dir):
    purchases = Inputs(spark, messy_shop_dir)["purchases"]
    slices = split_by_time(purchases, "loaded_at", 3)
    assert_same_rows(
        [row for time_slice in slices for row in collect_rows(time_slice)], purchases
    )

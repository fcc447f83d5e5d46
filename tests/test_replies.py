"""Tests for decoding service replies and encoding submissions. All bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.plans.feed.batches import (
    decode_feedback_batches,
    decode_request_batches,
    drop_end_of_feed,
    encode_submissions,
)
from pricewright.plans.feed.runs import extract_scores
from pricewright.sources.outputs import load_table
from pricewright.sources.replies import REQUEST_SCHEMA, decode_log, parse_replies
from tests.helpers import assert_same_rows
from tests.shop import arrow_table, as_columns, as_records, make_request, utc_timestamp


def make_reply_log(spark, bodies):
    rows = [
        ("run", index, utc_timestamp("2019-12-01"), body)
        for index, body in enumerate(bodies)
    ]
    return spark.createDataFrame(arrow_table("request_batches", rows))


BODY_KINDS = {
    as_records(): "readable",
    as_columns(): "readable",
    f" \n{json.dumps(' [ {} ] ')} ": "readable",
    '{"status":"batch processing finished ", "run": 1}': "end_of_feed",
    '{"status": "batch processing finished"}': "unreadable",
    '{"status": "batch processing finished "': "unreadable",
    '[{"status": "batch processing finished "}]': "unreadable",
    json.dumps('{"status": "batch processing finished "}'): "unreadable",
    '[{"SKU": 1}]': "unreadable",
    '{"SKU": {"0": 1}}': "unreadable",
    json.dumps(as_records({"SKU": 1})): "unreadable",
    json.dumps('[{"SKU": 1}, {"SKU"'): "unreadable",
    json.dumps('[{"SKU": 1}] trailing'): "unreadable",
    as_records({"SKU": 1}) + " trailing": "unreadable",
    json.dumps("[{'SKU': 1}]"): "unreadable",
    json.dumps('[{"SKU": 1}, 2]'): "unreadable",
    json.dumps('[{"SKU": 1}, null]'): "unreadable",
    json.dumps('{"SKU":{"0":3}},"user_id":{"0":4}'): "unreadable",
    as_records({"SKU": 1}) + ', "x": 2': "unreadable",
    json.dumps("null"): "unreadable",
    '""': "unreadable",
    "": "unreadable",
    None: "unreadable",
}


def test_parse_replies_classifies_bodies(spark):
    parsed = parse_replies(make_reply_log(spark, BODY_KINDS), REQUEST_SCHEMA).orderBy(
        "batch_idx"
    )
    assert dict(zip(BODY_KINDS, (row.kind for row in parsed.collect()))) == BODY_KINDS


def test_malformed_bodies_are_quarantined_unchanged(spark, tmp_path):
    source = {"request_batches": make_reply_log(spark, BODY_KINDS)}
    assert decode_request_batches(spark, source, str(tmp_path)).count() == 1
    quarantined = load_table(spark, f"{tmp_path}/unreadable_request_batches").select(
        "body"
    )
    assert_same_rows(
        quarantined,
        [[body] for body, kind in BODY_KINDS.items() if kind == "unreadable"],
    )
    assert drop_end_of_feed(spark, source).count() == len(BODY_KINDS) - 1


def test_trailing_content_after_json_object_gives_null_score(spark):
    suffixes = [', "x": 2', ',"value":{"result": 9}', ',"seal":1}', "}", " "]
    log = make_reply_log(spark, ['{"result": 1}' + suffix for suffix in suffixes])
    scores = extract_scores(spark, {"score_replies": log}).orderBy("batch_idx")
    assert [row.score for row in scores.collect()] == [None, None, None, None, 1.0]


def test_only_64_bit_json_integers_are_valid_ids(spark):
    ids = [2**63 - 1, -(2**63), 0, 2**63, 1.0, 1e30, "1", True, None, [1], {"id": 1}]
    records = [make_request("day", value, index) for index, value in enumerate(ids)]
    decoded = decode_log(
        make_reply_log(spark, [as_records(*records), as_columns(*records)]),
        REQUEST_SCHEMA,
    )
    expected = list(enumerate(ids[:3] + [None] * 8))
    assert_same_rows(decoded.select("user_id", "sku"), expected * 2)


def test_decodes_with_custom_record_schema(spark):
    body = as_columns(
        {"SKU": 1, "note.text": "hi", "stars": 4}, {"sku": 2, "stars": "4"}
    )
    schema = "SKU int, `note.text` string, stars double"
    decoded = decode_feedback_batches(
        spark, {"feedback_batches": make_reply_log(spark, [body])}, record_schema=schema
    )
    assert decoded.columns == ["run_id", "batch_idx", "sku", "note.text", "stars"]
    assert_same_rows(decoded, [("run", 0, 1, "hi", 4.0), ("run", 0, None, None, None)])


_ID_STRATEGY = st.none() | st.integers(-(2**63), 2**63 - 1)
# Exclude empty records, which have no row label in the column-oriented layout.
_RECORD_STRATEGY = st.fixed_dictionaries(
    {},
    optional={
        "dates": st.none() | st.text(),
        "SKU": _ID_STRATEGY,
        "user_id": _ID_STRATEGY,
        "extra": st.text(),
    },
).filter(bool)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(_RECORD_STRATEGY, max_size=12), min_size=5, max_size=10))
def test_records_round_trip_in_both_layouts(spark, batches):
    bodies = [
        layout(*batch) for batch in batches for layout in (as_records, as_columns)
    ]
    expected = [
        (index, record.get("dates"), record.get("SKU"), record.get("user_id"))
        for index in range(len(bodies))
        for record in batches[index // 2]
    ]
    assert_same_rows(
        decode_log(make_reply_log(spark, bodies), REQUEST_SCHEMA).drop("run_id"),
        expected,
    )


@pytest.mark.parametrize("layout", [as_records, as_columns])
def test_large_batch_is_decoded_without_truncation(spark, layout):
    count = 350_000
    body = layout(
        *(make_request("2019-12-01T00:00:00.000Z", n, -n) for n in range(count))
    )
    assert len(body) > 20_000_000
    decoded = decode_log(make_reply_log(spark, [body]), REQUEST_SCHEMA).where(
        "sku = -user_id"
    )
    assert decoded.selectExpr("count(DISTINCT sku)").first()[0] == count


def test_score_requires_top_level_numeric_result(spark):
    expected_scores = {
        '{"result": 1.5}': 1.5,
        ' {"a": [1], "result": -2}\n': -2.0,
        '{"result": 1e2}': 100.0,
        '{"result": 123456789012345678901234567890}': 1.2345678901234568e29,
        '{"result": "1.5"}': None,
        '{"result": "NaN"}': None,
        '{"result": NaN}': None,
        '{"result": true}': None,
        '{"result": [1]}': None,
        '{"RESULT": 1}': None,
        '{"result": 1, "cut": ': None,
        '{"result": 1}}': None,
        json.dumps('{"result": 1}'): None,
    }
    actual = extract_scores(
        spark, {"score_replies": make_reply_log(spark, expected_scores)}
    )
    assert_same_rows(actual.drop("run_id"), enumerate(expected_scores.values()))

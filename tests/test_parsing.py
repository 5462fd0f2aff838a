"""Tests for strict JSON decoding. Malformed lines and messages are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glucostride import schemas
from glucostride.analytics.quality import profile_fields
from glucostride.functions import epoch, json_outline, prompts
from glucostride.functions.payloads import (
    build_recommendation_payload,
    build_step_payload,
)
from glucostride.operators import parsing
from tests import brute_force
from tests.building import (
    MIDNIGHT,
    announcement_payload,
    at,
    make_df,
    record_line,
    collect_rows,
    step_message,
)
from tests.odd_tables import EDGE_CASE_LINES, REPLIES

VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(),
    st.text(),
    st.lists(st.integers()),
)
RECORDS = st.fixed_dictionaries(
    {
        "account": st.text() | VALUES,
        "time": st.floats(0, 5e9) | VALUES,
        "steps_count": st.integers(-(2**64), 2**64) | VALUES,
        "glucose_level": st.floats(0, 1_000) | VALUES,
    }
).map(json.dumps)


@st.composite
def damaged_lines(draw):
    text = record_line("a", 0.5, 12, 99.5)
    start = draw(st.integers(0, len(text)))
    replacement = draw(st.text('{}[]",:\\ \t\f.-+eE019nul', max_size=2))
    return text[:start] + replacement + text[start + draw(st.integers(0, 2)) :]


def assert_decoding_matches_reference(spark, lines):
    lines_df = make_df(
        spark, [("f", n, line) for n, line in enumerate(lines)], schemas.RECORD_LINES
    )
    parsed_rows = parsing.parse_lines(lines_df).collect()
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        reason, reading = brute_force.decode_line(row.raw_line.encode())
        assert row.reason == reason, row.raw_line
        assert reason or {name: row[name] for name in reading} == reading


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        [(n, at(0), payload) for n, payload in enumerate(payloads)],
        schemas.MESSAGES,
    )


def test_edge_case_lines_match_reference_decoder(spark):
    assert_decoding_matches_reference(spark, EDGE_CASE_LINES)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(RECORDS | damaged_lines(), min_size=60, max_size=100))
def test_random_lines_match_reference_decoder_in_canonical_and_noncanonical_layouts(
    spark, texts
):
    assert_decoding_matches_reference(spark, texts + [f" {text}" for text in texts])


def test_decodes_long_escaped_string_without_truncation(spark):
    assert_decoding_matches_reference(spark, [record_line('é"\n' * 200_000, 0)])


def test_accepts_valid_json_regardless_of_size_or_depth(spark):
    extra_fields = [
        f'"deep": {"[" * 50_000}{"]" * 50_000}',
        f'"number": {"9" * 1_001}',
        f'"{"n" * 50_001}": 1',
        f'"text": "{"x" * 21_000_000}"',
        f'"glucose_level": 100.{"0" * 1_001}',
    ]
    valid_lines = [
        f"{record_line('a', 0, 3)[:-1]}, {field}}}" for field in extra_fields
    ]
    long_account_line = record_line("a" * 21_000_000, 0, 3)
    invalid_lines = [
        valid_lines[0].replace("[]", "[,]"),
        valid_lines[1].replace("number", "steps_count"),
    ]
    numbered_lines = enumerate([*valid_lines, long_account_line, *invalid_lines])
    parsed_df = parsing.parse_lines(
        make_df(spark, list(numbered_lines), "n bigint, raw_line string")
    )
    assert collect_rows(
        parsed_df.select("n", "reason", F.length("account"), "glucose_level")
    ) == [
        *((n, None, 1, 100) for n in range(5)),
        (5, None, 21_000_000, 100),
        (6, "bad_json", None, None),
        (7, "bad_steps", 1, 100),
    ]
    profile_df = profile_fields(
        make_df(spark, [("f", 1, valid_lines[2])], schemas.RECORD_LINES)
    )
    assert ("n" * 50_001, "number") in collect_rows(
        profile_df, "field_name", "json_type"
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'{}[]:, 1-"', '"a"', '"a":', "{}", "null"])).map("".join)
)
def test_json_outline_accepts_same_inputs_as_standard_parser(text):
    reason, _ = brute_force.decode_line(text.encode())
    assert (json_outline.reduced(text) is None) == (reason in ("blank", "bad_json"))


def test_filters_on_parsed_fields_do_not_duplicate_json_parsing(spark, odd_dir):
    lines_df = spark.read.parquet(f"{odd_dir}/record_lines.parquet")
    filtered_df = parsing.valid_lines(lines_df).filter(
        "steps_count > 1 AND account <> ''"
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_normalizes_announcement_times_across_time_zones(spark):
    times = [
        "2025-03-09T00:00:01",
        "2025-03-09T00:00:01.25Z",
        "2025-03-08T18:30:01-05:30",
    ]
    parsed_df = parsing.parse_announcements(
        make_messages_df(
            spark, *(announcement_payload("f.gz", event_time=time) for time in times)
        )
    )
    assert collect_rows(parsed_df, "message_id", "event_time", "object_name") == [
        (0, 1, "data/f.gz"),
        (1, 1.25, "data/f.gz"),
        (2, 1, "data/f.gz"),
    ]


def test_announcement_status_reports_first_validation_error(spark):
    status_by_payload = {
        None: "bad_json",
        "[]": "bad_json",
        announcement_payload("f.gz", file_name=1, event_time="never"): "bad_field",
        announcement_payload("f.gz", event_time="2025-02-30T00:00:00"): "bad_time",
        announcement_payload("f.gz", account_id=None): "ok",
    }
    parsed_df = parsing.parse_announcements(make_messages_df(spark, *status_by_payload))
    assert dict(collect_rows(parsed_df, "payload", "status")) == status_by_payload


def test_step_messages_allow_single_or_double_but_not_triple_encoding(spark):
    double_encoded = step_message('a"b', 5)
    single_encoded = json.loads(double_encoded)
    triple_encoded = json.dumps(double_encoded)
    parsed_df = parsing.parse_step_messages(
        make_messages_df(spark, single_encoded, double_encoded, triple_encoded)
    )
    assert collect_rows(
        parsed_df, "message_id", "encoding", "account", "total_steps"
    ) == [
        (0, "single", 'a"b', 5),
        (1, "double", 'a"b', 5),
        (2, "invalid", None, None),
    ]


@pytest.mark.parametrize("account", ['a"b\\', "[é😀]", "\n\0"])
def test_step_payloads_round_trip(spark, account):
    totals_df = make_df(spark, [(account, 5)], "account string, total_steps bigint")
    single_encoded, double_encoded = totals_df.select(
        build_step_payload(), build_step_payload(double_encode=True)
    ).first()
    assert json.loads(single_encoded) == {"account": account, "total_steps": 5}
    assert json.loads(double_encoded) == single_encoded


def test_recommendation_payloads_round_trip_on_one_line(spark):
    rows = [("a", -(2**63), 1e-7 / 3, reply) for reply in REPLIES if reply is not None]
    schema = (
        "account string, total_steps bigint, avg_glucose double, recommendation string"
    )
    encoded_df = make_df(spark, rows, schema).select(build_recommendation_payload())
    payloads = [payload for (payload,) in encoded_df.collect()]
    assert [tuple(json.loads(payload).values()) for payload in payloads] == rows
    assert not any("\n" in payload for payload in payloads)


def test_device_times_round_to_the_nearest_microsecond(spark):
    times_df = make_df(
        spark, [(MIDNIGHT + 0.1,), (MIDNIGHT + 0.9999998,)], "time double"
    )
    micros_df = times_df.select(
        F.unix_micros(epoch.to_nearest_timestamp(F.col("time"))) - MIDNIGHT * 10**6
    )
    assert collect_rows(micros_df) == [(100_000,), (1_000_000,)]


@pytest.mark.parametrize(
    ("level", "text"),
    [
        (100.04999999, "100.1"),
        (-0.04, "0.0"),
        (-0.25, "-0.3"),
        (12_345_678.0, "12345678.0"),
    ],
)
def test_prompts_format_glucose_as_fixed_point_with_one_decimal(spark, level, text):
    prompt_data = (
        spark.range(1)
        .select(prompts.format_prompt_data(F.lit(-1_200), F.lit(level), 600))
        .first()[0]
    )
    assert (
        prompt_data
        == f"glucose level:{text} mg/dL, steps counted for the last 10 mins:-1200 steps"
    )

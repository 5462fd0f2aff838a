"""Tests for text model calls. Replies, the URL and the token are fake; no requests are sent."""

import json
import time
from urllib.error import HTTPError, URLError

import pytest

from glucostride import schemas
from glucostride.models import hosted
from glucostride.models.hosted import HostedModel
from glucostride.models.text import RuleModel, TextModel
from glucostride.operators.recommending import (
    build_reply_cache,
    with_cached_replies,
    with_replies,
)
from tests.building import at, make_df, collect_rows

SUMMARY_SCHEMA = "account string, total_steps bigint, avg_glucose double"
URL = "https://model.invalid/models/small"


def make_counting_model(spark):
    """Return a model that echoes its prompt, plus accumulators counting connections and calls."""
    connections = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)

    class CountingModel(TextModel):
        def connect(self):
            connections.add(1)
            return lambda prompt: calls.add(1) or prompt

    return CountingModel(), connections, calls


def make_scripted_model(*outcomes):
    """Return a hosted model stubbed to produce `outcomes` in order, plus its captured requests."""
    requests = []

    def transport(request):
        outcome = outcomes[len(requests)]
        requests.append(request)
        if isinstance(outcome, Exception):
            raise outcome
        return json.dumps(outcome).encode()

    return HostedModel(URL, transport, attempts=3, first_pause=0), requests


def reply(*texts):
    return {"candidates": [{"content": {"parts": [{"text": text} for text in texts]}}]}


def make_http_error(code):
    return HTTPError(URL, code, "made up", {}, None)


def test_refused_and_failed_rows_are_retained_without_affecting_others(spark):
    rows = [
        ("a", 1, 69.9),
        ("b", 0, 69.9999999),
        ("c", 0, 140.1),
        ("d", 5, 0.0),
        ("e", -1, 90.0),
    ]
    replies_df = with_replies(
        make_df(spark, rows, SUMMARY_SCHEMA).coalesce(1), RuleModel(strict=True)
    )
    assert collect_rows(replies_df, "account", "recommendation", "status") == [
        ("a", "low_active", "ok"),
        ("b", "in_range_idle", "ok"),
        ("c", "high_idle", "ok"),
        ("d", "", "refused"),
        ("e", "", "failed"),
    ]


def test_connects_once_per_task(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    model, connections, calls = make_counting_model(spark)
    summaries_df = make_df(
        spark, [("a", n, 90.0) for n in range(100)], SUMMARY_SCHEMA
    ).coalesce(1)
    for row in with_replies(summaries_df, model).collect():
        prompt_data = (
            f"90.0 mg/dL, steps counted for the last 5 mins:{row.total_steps} steps"
        )
        assert prompt_data in row.recommendation
    assert (connections.value, calls.value) == (1, 100)


def test_concurrent_replies_match_their_input_rows(spark):
    summaries_df = make_df(
        spark, [(str(n), n % 3, float(n)) for n in range(200)], SUMMARY_SCHEMA
    )
    concurrent_df = with_replies(
        summaries_df, HostedModel(URL, hosted.dry_run, max_calls=64)
    )
    assert collect_rows(concurrent_df) == collect_rows(
        with_replies(summaries_df, RuleModel())
    )


def test_calls_model_once_per_uncached_key(spark):
    stored_rows = [
        ("x", at(0), 5, 100.9, "older", at(1)),
        ("y", at(0), 5, 100.1, "newer", at(2)),
        ("z", at(0), 5, 100.5, " \n", at(3)),
    ]
    cache_df = build_reply_cache(
        make_df(spark, stored_rows, schemas.STORED_RECOMMENDATIONS)
    )
    rows = [("a", 5, 100.5)] + [("b", 5, 101.0), ("c", 5, 101.9), ("d", 6, 100.5)] * 20
    model, _, calls = make_counting_model(spark)
    result_df = with_cached_replies(
        make_df(spark, rows, SUMMARY_SCHEMA), cache_df, model
    )
    cache_hits_df = result_df.filter("source = 'cache'")
    assert collect_rows(cache_hits_df, "account", "recommendation") == [("a", "newer")]
    assert result_df.filter("source = 'model'").count() == 60
    assert calls.value == 2


def test_request_includes_system_instruction_settings_and_token(monkeypatch):
    monkeypatch.setenv(hosted.TOKEN_VARIABLE, "made-up-token")
    model, requests = make_scripted_model(reply("Take ", "a walk."))
    assert model.connect()("How am I?") == "Take a walk."
    (request,) = requests
    body = json.loads(request.data)
    assert request.full_url == f"{URL}:generateContent"
    assert request.get_header("Authorization") == "Bearer made-up-token"
    assert body["contents"] == [{"role": "user", "parts": [{"text": "How am I?"}]}]
    assert body["systemInstruction"]["parts"] == [{"text": hosted.SYSTEM_INSTRUCTION}]
    assert body["generationConfig"] == hosted.DECODING
    assert [setting["threshold"] for setting in body["safetySettings"]] == [
        "BLOCK_ONLY_HIGH"
    ] * 4


@pytest.mark.parametrize(
    "response", [{}, {"candidates": [{"finishReason": "SAFETY"}]}, reply()]
)
def test_response_without_text_is_treated_as_refusal(response):
    model, _ = make_scripted_model(response)
    assert model.connect()("How am I?") is None


def test_retries_rate_limit_and_network_errors():
    model, _ = make_scripted_model(
        make_http_error(429), URLError("made up"), reply("Rest.")
    )
    assert model.connect()("How am I?") == "Rest."


@pytest.mark.parametrize(("code", "n_requests"), [(400, 1), (401, 1), (503, 3)])
def test_raises_on_non_retryable_error_or_exhausted_retries(code, n_requests):
    model, requests = make_scripted_model(*[make_http_error(code)] * 3)
    with pytest.raises(HTTPError):
        model.connect()("How am I?")
    assert len(requests) == n_requests


def test_reloads_rejected_token_without_consuming_an_attempt(monkeypatch, tmp_path):
    token_file = tmp_path / "token"
    monkeypatch.setenv(hosted.TOKEN_FILE_VARIABLE, str(token_file))
    model, requests = make_scripted_model(
        make_http_error(401), make_http_error(503), reply("Rest.")
    )
    token_file.write_text("made-up-old\n")
    call_model = model.connect_counting()
    token_file.write_text("made-up-new\n")
    assert call_model("How am I?") == ("Rest.", 2)
    auth_headers = [request.get_header("Authorization") for request in requests]
    assert auth_headers == [
        "Bearer made-up-old",
        "Bearer made-up-new",
        "Bearer made-up-new",
    ]


@pytest.mark.parametrize("max_calls", [3, 20])
def test_concurrency_limit_applies_across_all_tasks(spark, max_calls):
    def slow_transport(request):
        start = time.time()
        time.sleep(0.05)
        return json.dumps(hosted.build_response_body(f"{start} {time.time()}")).encode()

    summaries_df = make_df(
        spark, [("a", n, 90.0) for n in range(80)], SUMMARY_SCHEMA
    ).repartition(40)
    replies_df = with_replies(
        summaries_df, HostedModel(URL, slow_transport, max_calls=max_calls)
    )
    intervals = [
        tuple(map(float, row.recommendation.split())) for row in replies_df.collect()
    ]
    in_flight_counts = [
        sum(start <= now < end for start, end in intervals) for now, _ in intervals
    ]
    assert len(intervals) == 80 and 1 < max(in_flight_counts) <= max_calls


def test_resolves_hosted_model_from_session_config(spark, configure):
    assert hosted.configured_model(spark).name == "dry-run"
    configure({hosted.URL_SETTING: URL})
    assert hosted.configured_model(spark) == HostedModel(URL)


def test_requires_https_to_protect_token():
    with pytest.raises(ValueError, match="HTTPS"):
        hosted.open_model("http://model.invalid/models/small")

"""Tests for the circuit breaker and response cache, using fake models, errors and replies."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedhouse.models.breaker import CircuitBreaker
from feedhouse.operators import inference
from feedhouse.operators.inference import (
    HEALTH_CHECK_TEXTS,
    with_embeddings,
    with_replies,
)
from tests.support import get_executed_plan, make_df, rows_of


def ask(model, requests):
    calls = []

    def counting_model(batch):
        calls.append(batch)
        return model(batch, len(calls))

    breaker = CircuitBreaker(counting_model, [-1, -2], 128, wait=lambda seconds: None)
    return breaker.ask(requests) + breaker.ask([]), len(calls)


@pytest.mark.parametrize("error", [TimeoutError("slow"), RuntimeError("out of memory")])
def test_breaker_limits_calls_to_failing_model_for_any_error_type(error):
    def failing_model(batch, call_number):
        raise error

    outcomes, call_count = ask(failing_model, range(10_000))
    failure = {"cause": type(error).__name__, "detail": str(error), "outage": True}
    assert outcomes == [{"failure": failure}] * 10_000 and call_count <= 6


@given(
    st.sets(st.integers(-1, 299), max_size=6), st.integers(1, 40), st.integers(0, 15)
)
def test_outage_is_never_misclassified_as_rejected_input(
    rejected, outage_start, outage_length
):
    def model(batch, call_number):
        if (
            outage_start <= call_number < outage_start + outage_length
            or rejected.intersection(batch)
        ):
            raise RuntimeError("out of memory")
        return batch

    for request, outcome in enumerate(ask(model, range(300))[0]):
        if "answer" in outcome:
            assert outcome["answer"] == request
        elif not outcome["failure"]["outage"] or not outage_length:
            assert request in rejected and not outcome["failure"]["outage"]


def test_rejecting_all_inputs_is_not_an_outage_when_health_checks_pass():
    def model(batch, call_number):
        return [1 / (request < 0) for request in batch]

    assert {outcome["failure"]["outage"] for outcome in ask(model, range(20))[0]} == {
        False
    }


@pytest.fixture
def call_log(tmp_path):
    path = tmp_path / "calls"

    def log_inputs(texts):
        with path.open("a") as log:
            log.writelines(
                f"{json.dumps(text)}\n"
                for text in texts
                if text not in HEALTH_CHECK_TEXTS
            )

    def drain_log():
        path.touch()
        lines = path.read_text().splitlines()
        path.write_text("")
        return sorted(map(json.loads, lines))

    return log_inputs, drain_log


def test_embeddings_are_cached_per_model(spark, warehouse, call_log):
    log_inputs, drain_log = call_log

    def embed(texts):
        if "refused" in texts:
            raise ValueError
        log_inputs(texts)
        return [[len(text)] for text in texts]

    def run(run_id, model, *texts):
        cache = warehouse.answers(run_id).of("embeddings", model)
        embedded = with_embeddings(
            make_df(spark, "post_text string", zip(texts)), embed, cache
        )
        return rows_of(embedded, "embedding", "embedded_in"), drain_log()

    expected_first = [(None, "1"), ([0.0], "1"), ([1.0], "1"), ([1.0], "1")]
    assert run("1", "org/a:1", None, "x", "x", "refused") == (expected_first, ["", "x"])
    expected_second = [(None, "2"), ([0.0], "1"), ([1.0], "1"), ([1.0], "2")]
    assert run("2", "org/a:1", "", "x", "X", "refused") == (expected_second, ["X"])
    assert run("3", "org/a:2", "x") == ([([1.0], "3")], ["x"])
    assert spark.read.parquet(warehouse.path("answers/embeddings")).count() == 4


def test_only_valid_json_replies_are_reused(spark, warehouse, call_log):
    log_inputs, drain_log = call_log

    def echo(prompts, temperature):
        log_inputs([prompt.body for prompt in prompts])
        return [prompt.body for prompt in prompts]

    rows = [(body, []) for body in ("{}", "{}", "busy", "busy")]
    prompts = make_df(
        spark, "prompt_body string, choices array<array<long>>", rows
    ).repartition(3)

    def run(run_id, instruction):
        replies = with_replies(
            prompts, instruction, echo, warehouse.answers(run_id).of("r", "echo")
        )
        return sorted(set(rows_of(replies, "label_reply", "labelled_in"))), drain_log()

    assert run("1", "Label.") == ([("busy", "1"), ("{}", "1")], ["busy", "{}"])
    assert run("2", "Label.") == ([("busy", "2"), ("{}", "1")], ["busy"])
    assert run("3", "Label well.")[1] == ["busy", "{}"]


def test_model_inputs_are_shuffled_once(spark, monkeypatch):
    plans = {}
    original_materialize = inference.materialize

    def materialize_spy(rows, purpose):
        plans[purpose] = get_executed_plan(rows)
        return original_materialize(rows, purpose)

    monkeypatch.setattr(inference, "materialize", materialize_spy)
    posts = spark.range(0, 40, 1, 4).selectExpr(
        "id", "repeat('a', int(id % 3)) AS post_text"
    )
    embedded = with_embeddings(
        posts, lambda texts: [[float(len(text))] for text in texts]
    )
    assert rows_of(embedded, "id", "embedding") == [(n, [n % 3]) for n in range(40)]
    assert plans["answers"].count("Exchange") == 1

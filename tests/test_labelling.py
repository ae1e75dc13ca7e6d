"""Tests for model calls, prompt building and reply parsing, using synthetic replies."""

import hashlib
import json

import pytest

from feedhouse.models import Models, Prompt
from feedhouse.models.ollama import ollama_models
from feedhouse.operators import labelling
from feedhouse.operators.inference import with_embeddings
from feedhouse.operators.issues import failure_causes
from feedhouse.operators.partitioning import spread
from feedhouse.plans import enrichment
from feedhouse.queries import labels
from tests.samples import ACCOUNTS, LABELS, TOKEN
from tests.support import make_df, rows_of, settings, write_dataset


@pytest.fixture(scope="module")
def lookups(spark):
    return make_df(spark, "social_accounts", ACCOUNTS), make_df(
        spark, "label_options", LABELS
    )


def make_label_reply(format_id="1", strategy="1"):
    return f'{{"format_id": {format_id}, "content_pillar_id": 2, "strategy_pillar_id": {strategy}}}'


def test_replies_are_parsed_strictly(spark, lookups):
    valid_ids = [
        "2",
        "2.0",
        '"2"',
        "2e0",
        '1, "format_id": 2',
        '2, "x": {"format_id": 1}',
    ]
    invalid_ids = [
        "2.5",
        '"2.0"',
        '" 2"',
        "true",
        "null",
        "[2]",
        "99",
        "1e400",
        "9" * 30,
    ]
    malformed = [
        "",
        f"```json\n{make_label_reply()}\n```",
        f"{make_label_reply()} Done.",
        f"[{make_label_reply()}]",
        make_label_reply() * 2,
    ]
    malformed += [
        make_label_reply().replace('"', "'"),
        make_label_reply()[:-1],
        make_label_reply(strategy="1,"),
    ]
    cases = [
        *[
            (1, f"\n {make_label_reply(value)} ", (2, 2, 1, None))
            for value in valid_ids
        ],
        *[
            (1, make_label_reply(value), (None, 2, 1, "bad_label"))
            for value in invalid_ids
        ],
        *[(1, text, (None, None, None, "invalid_json")) for text in malformed],
        *[
            (account, make_label_reply(), (1, 2, None, "bad_label"))
            for account in (4, 77, None)
        ],
        (1, "{}", (None, None, None, "bad_label")),
        (1, None, (None, None, None, "no_reply")),
    ]
    rows = [(post_id, *case[:2]) for post_id, case in enumerate(cases)]
    posts = make_df(spark, "post_id long, account_id long, label_reply string", rows)
    expected = [(*row, *case[2]) for row, case in zip(rows, cases, strict=True)]
    assert rows_of(labelling.parse_replies(posts, *lookups)) == expected


def test_prompt_contains_options_full_text_and_neighbours(spark, tmp_path):
    long_text = "🌲" * 400 + " {0} %s"
    feed = [
        {
            "post_id": post_id,
            "account_id": 1,
            "post_text": text,
            "embedding": [1.0] * 32,
        }
        for post_id, text in enumerate([long_text, long_text, None])
    ]
    data = write_dataset(
        tmp_path, post_feed=feed, social_accounts=ACCOUNTS, label_options=LABELS
    )
    options = (
        "FORMATS:\n1 -> Note\n2 -> Clip\n\nCONTENT PILLARS:\n1 -> Helpful\n2 -> Offer\n\n"
        "STRATEGY PILLARS:\n1 -> Workshop\n\nPOST:\n"
    )
    similar_header = "\n\nSIMILAR POSTS FROM SAME SOURCE:\n"
    excerpt = "- " + "🌲" * 300
    bodies = dict(rows_of(labels.build_prompts(spark, data), "post_id", "prompt_body"))
    assert bodies[0] == bodies[1] == f"{options}{long_text}{similar_header}- "
    assert bodies[2] == f"{options}{similar_header}{excerpt}\n{excerpt}"


def test_model_failure_is_isolated_to_the_failing_post(spark, lookups):
    valid_reply = make_label_reply()

    def complete(prompts, temperature):
        if temperature != 0 or any(
            "POST:\npoison" in prompt.body for prompt in prompts
        ):
            raise ConnectionError
        return [
            valid_reply for prompt in prompts if "POST:\nskipped" not in prompt.body
        ]

    texts = ["poison", "skipped", *[f"post {i}" for i in range(60)]]
    rows = [
        (post_id, 1, text, [1.0, float(post_id)]) for post_id, text in enumerate(texts)
    ]
    schema = "post_id long, account_id long, post_text string, embedding array<float>"
    labelled = enrichment.label_posts(
        make_df(spark, schema, rows), *lookups, Models(complete, 2)
    )
    assert rows_of(labelled, "post_id", "format_id", "label_error") == [
        *[(post_id, None, "no_reply") for post_id in (0, 1)],
        *[(post_id, 1, None) for post_id in range(2, 62)],
    ]


def test_records_one_issue_per_failed_reply(spark, small_data, warehouse):
    parsed = labels.parse_label_replies(spark, small_data, warehouse.location)
    issues = rows_of(warehouse.issues.read(), "detail", "code")
    failed = rows_of(parsed.dropna(subset="label_error"), "post_id", "label_error")
    assert (
        failed
        and sorted((json.loads(text)["post_id"], code) for text, code in issues)
        == failed
    )


def test_stub_embedding_counts_all_tokens(spark, tmp_path):
    tokens_by_text = {
        None: [],
        " \t\r\n": [],
        "a A\na": ["a", "A", "a"],
        "b " * 70_000: ["b"] * 70_000,
    }
    tokens_by_text["x\N{NO-BREAK SPACE}y"] = ["x\N{NO-BREAK SPACE}y"]
    feed = [
        {"post_id": post_id, "post_text": text}
        for post_id, text in enumerate(tokens_by_text)
    ]
    vectors = rows_of(
        labels.embed_posts(spark, write_dataset(tmp_path, post_feed=feed))
    )
    for (_, vector), tokens in zip(vectors, tokens_by_text.values(), strict=True):
        buckets = [hashlib.md5(token.encode()).digest()[0] % 32 for token in tokens]
        assert vector == [buckets.count(bucket) for bucket in range(32)]


def test_embedding_requests_are_deduplicated_and_batched(spark, tmp_path):
    log_path = tmp_path / "calls"

    def embed(texts):
        with log_path.open("a") as log:
            log.write(json.dumps(texts) + "\n")
        return [[len(text)] for text in texts]

    texts = [None, *["x" * (i % 50) for i in range(500)]]
    embedded = with_embeddings(
        make_df(spark, "post_text string", zip(texts)).repartition(7), embed
    )
    for _ in range(2):
        assert rows_of(embedded, "embedding") == sorted(
            ([len(text or "")],) for text in texts
        )
    batches = [json.loads(line) for line in log_path.read_text().splitlines()]
    assert sorted(text for batch in batches for text in batch) == sorted(set(texts[1:]))
    assert max(map(len, batches)) > 1


def test_embedding_retries_transient_errors_and_reports_persistent_failures(spark):
    transient_errors = [TimeoutError(), ConnectionError()]

    def embed(texts):
        if "refused" in texts:
            raise ValueError(
                f'No luck at "https://models.example?access_token={TOKEN}"'
            )
        if texts == ("flaky",) and transient_errors:
            raise transient_errors.pop()
        return [[1.0]] * len(texts)

    posts = make_df(
        spark, "post_id long, post_text string", enumerate(["fine", "flaky", "refused"])
    )
    embedded = with_embeddings(posts, embed)
    assert rows_of(embedded, "post_id", "embedding") == [
        (0, [1.0]),
        (1, [1.0]),
        (2, None),
    ]
    assert rows_of(
        failure_causes(enrichment.embedding_issues(embedded, "post_id"))
    ) == [
        (
            "embed",
            2,
            "ValueError",
            'No luck at "https://models.example?access_token=REDACTED"',
        )
    ]


def test_ollama_requests():
    requests = []

    def fake_post(url, payload):
        requests.append((url, payload))
        return {
            "embeddings": [[0.5] * 3 for _ in payload.get("input", [])],
            "response": "{}",
        }

    models = ollama_models("http://models.example/", "embedder", "chatter", fake_post)
    assert models.embedding_size == 3 and len(models.embed(["a", "b"])) == 2
    assert models.complete(
        [Prompt("Do this.", "To that.", ((1, 2), (3,), ()))], 0.0
    ) == ["{}"]
    url, payload = requests[-1]
    assert url == "http://models.example/api/generate" and payload["model"] == "chatter"
    assert (payload["system"], payload["prompt"]) == ("Do this.", "To that.")
    allowed_ids = [field["enum"] for field in payload["format"]["properties"].values()]
    assert allowed_ids == [[1, 2], [3], [None]]
    assert payload["options"] == {"temperature": 0.0}


def test_prompt_excerpts_are_not_reshuffled(spark, lookups):
    post_rows = [(n, ACCOUNTS[0][0], f"text {n}") for n in range(9)]
    posts = make_df(spark, "post_id long, account_id long, post_text string", post_rows)
    edges = [(n, 1, (n + 1) % 9) for n in range(9)]
    neighbours = make_df(
        spark, "post_id long, neighbour_rank int, neighbour_id long", edges
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prompts = labelling.with_prompts(
            posts, neighbours, labelling.option_lists(*lookups)
        )
        prompt_partitions = prompts.selectExpr(
            "post_id", "spark_partition_id()", "right(prompt_body, 8)"
        )
        post_ids, partition_ids, excerpts = zip(
            *rows_of(prompt_partitions), strict=True
        )
    assert list(excerpts) == [f"- text {(n + 1) % 9}" for n in range(9)]
    post_partitions = spread(posts, "post_id").selectExpr(
        "post_id", "spark_partition_id()"
    )
    assert list(zip(post_ids, partition_ids, strict=True)) == rows_of(post_partitions)


def test_prompts_span_multiple_partitions_only_for_large_accounts(spark, lookups):
    (large_account, *_), (small_account, *_) = ACCOUNTS[:2]
    ids_by_account = {
        large_account: range(400),
        small_account: range(400, 408),
        -1: range(408, 410),
    }
    rows = [
        (n, account, f"{n} " * n or None)
        for account, ids in ids_by_account.items()
        for n in ids
    ]
    posts = make_df(
        spark, "post_id long, account_id long, post_text string", [*rows, rows[401]]
    )
    edges = [
        (post_id, account, rank, ids[(i + rank) % len(ids)])
        for account, ids in ids_by_account.items()
        for i, post_id in enumerate(ids)
        for rank in range(i % 6, 0, -1)
    ]
    edge_schema = "post_id long, account_id long, neighbour_rank int, neighbour_id long"
    inputs = (
        posts,
        make_df(spark, edge_schema, edges),
        labelling.option_lists(*lookups),
    )
    prompts = labelling.with_prompts(*inputs, same_account=True)
    assert rows_of(prompts) == rows_of(labelling.with_prompts(*inputs))
    account_partitions = set(
        rows_of(prompts.selectExpr("account_id", "spark_partition_id() AS task"))
    )
    accounts = [account for account, _ in account_partitions]
    assert accounts.count(small_account) == 1 < accounts.count(large_account)

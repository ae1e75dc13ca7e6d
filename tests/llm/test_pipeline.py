import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from feedhouse.storage.scratch import materialize
from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    tokenizer_path,
)
from tests.support import make_df, rows_of

QUESTION = random_text("question", 30)
SHARED = random_text("shared", 60)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tables"))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_processes_previous_stage_output(spark, side_tables):
    # Every fourth document is deliberately corrupted.
    rows = [
        (n, random_text(n) if n % 4 else random_text(n).upper()) for n in range(120)
    ]
    rows += [
        (200, random_text(1)),
        (201, f"{random_text(201)}|{SHARED}"),
        (202, f"{random_text(202)}+{SHARED}"),
    ]
    rows += [(203, f"{random_text(203)} {QUESTION}"), *edge_case_rows()]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    schema, dropped_ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, side_tables), "stage")
        assert output_df.dtypes == schema
        dropped_rows = set(rows_of(docs_df, "doc_id")) - set(
            rows_of(output_df, "doc_id")
        )
        dropped_ids_by_stage.append(
            {doc_id for (doc_id,) in dropped_rows if doc_id in range(1000)}
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [set(range(0, 120, 4)), {200}, set(), {203}]
    trimmed_rows = rows_of(docs_df.filter("doc_id = 202"), "text", "n_chars")
    assert trimmed_rows == [(f"{random_text(202)}+", len(random_text(202)) + 1)]

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, side_tables)
    texts = rows_of(docs_df, "doc_id", "text")
    expected = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in texts]
    assert rows_of(tokens_df, "doc_id", "ids") == expected


def test_each_stage_handles_empty_input(spark, side_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), side_tables).collect() == []


def test_pipeline_deduplicates_and_retains_most_high_quality_documents(
    spark, small_data
):
    retained_ids = {
        doc_id
        for (doc_id,) in rows_of(corpus_pipeline.run(spark, small_data), "doc_id")
    }
    texts = dict(read_table_rows(small_data, "documents", "doc_id", "text"))
    high_quality_ids = {
        n
        for n, label in read_table_rows(small_data, "labels", "doc_id", "quality")
        if label
    }
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert len(retained_ids & high_quality_ids) >= 0.8 * len(high_quality_ids)

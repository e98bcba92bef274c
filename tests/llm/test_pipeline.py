from collections import Counter

import pytest

import corpus_pipeline
from doortime.sources.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    random_text,
    collect_sorted,
)
from tests.llm.test_packing import assert_contiguous_sequences
from tests.llm.test_toxicity import (
    LABELS,
    TRAINING_ROWS,
    random_toxic_text,
    create_labels_df,
)


def write_corpus(spark, data_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_labels_df(spark, LABELS).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer_dir):
    rows_to_drop = [
        (600, random_toxic_text(600)),
        (601, random_text(101).replace(" ", "")),
        (602, random_text(102) + " more"),
    ]
    book_rows = [(doc_id, random_text(doc_id), "books") for doc_id in range(700, 740)]
    rows = [*EDGE_CASE_ROWS, *TRAINING_ROWS, *rows_to_drop, *book_rows]
    data_dir, docs_df = write_corpus(spark, tmp_path, rows), create_documents_df(
        spark, rows
    )
    input_ids = {row[0] for row in rows}
    removed_ids = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        output_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        input_ids, removed_ids[name] = output_ids, input_ids - output_ids

    assert removed_ids["toxicity"] == {
        600,
        *(doc_id for doc_id, toxic in LABELS if toxic),
    }
    assert removed_ids["exact_dedup"] == {1, 2, 601}
    assert removed_ids["near_dedup"] == {602}
    assert {3, None} < removed_ids["mixing"] and not removed_ids["mixing"] & set(
        range(700, 740)
    )
    assert not removed_ids["packing"]
    assert assert_contiguous_sequences(docs_df.collect(), 4096) > 1


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [1, 2, 6]),
        ("near_dedup", []),
        ("packing", []),
    ],
)
def test_stage_handles_raw_edge_case_rows_in_isolation(
    spark, tmp_path, tokenizer_dir, name, dropped
):
    rows = [*EDGE_CASE_ROWS, *TRAINING_ROWS[1:8]]
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = create_documents_df(spark, rows)
    result_df = stage(spark, docs_df, write_corpus(spark, tmp_path, rows))
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert set(collect_sorted(result_df.select(CONFLICTING_COLUMNS))) == {
            tuple(CONFLICTING_COLUMNS)
        }
    output_ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert sort_rows([*output_ids, *dropped]) == sort_rows(row[0] for row in rows)


def test_mixing_samples_edge_case_rows_without_modifying_them(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    sampled_df = corpus_pipeline.balance_sources(spark, docs_df, str(tmp_path))
    assert (
        {-(2**63)}
        <= {row.doc_id for row in sampled_df.collect()}
        <= {-(2**63), 4, 5, 6}
    )
    assert sampled_df.exceptAll(docs_df).isEmpty()


def test_mixing_keeps_all_documents_when_sources_are_balanced(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(i, random_text(i, 20), f"source{i % 4}") for i in range(200)]
    )
    assert collect_sorted(
        corpus_pipeline.balance_sources(spark, docs_df, str(tmp_path))
    ) == collect_sorted(docs_df)


def test_mixing_rebalances_skewed_sources_within_total_budget(spark, tmp_path):
    rows = [(i, random_text(i, 20), "books" if i < 10 else "web") for i in range(200)]
    sampled_df = corpus_pipeline.balance_sources(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    assert Counter(row.source for row in sampled_df.collect()) == {
        "books": 40,
        "web": 160,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []

import random
import zlib

import pytest
from pyspark.sql import functions as F

from doortime.llm import queries
from doortime.llm.tables import read_labels
from doortime.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    collect_sorted,
)

# Synthetic words used in place of real insults.
INSULTS = ["blorkwit", "snarfhead", "grumplug", "zwackel"]


def random_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed).split()
    for i in rng.sample(range(len(words)), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


TRAINING_ROWS = [
    (i, random_toxic_text(i) if i % 8 == 0 else random_text(i)) for i in range(100, 500)
]
LABELS = [(i, int(i % 8 == 0)) for i in range(100, 500)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(
        spark, [*LABELS, *LABELS[:9], (1, 0), (2, None), (None, 1), (9999, 1)]
    )
    return fit_toxicity(
        create_documents_df(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS]), labels_df
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labeled_pdf = scores_df.join(read_labels(spark, data_dir), "doc_id").toPandas()
    assert labeled_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labeled_pdf.doc_id
    ]
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() > 0.95
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.85


def test_detects_toxicity_anywhere_in_long_text(spark, model):
    rows = [
        (1, LONG_TEXT),
        (2, f"{LONG_TEXT} {random_toxic_text(1)}"),
        (3, "“BLORKWIT”, snarfhead… Zwackel!"),
    ]
    predictions_df = score_toxicity(create_documents_df(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert collect_sorted(predictions_df) == [(1, 0), (2, 1), (3, 1)]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    non_toxic_df = score_toxicity(docs_df, model).where(F.col("score").between(0, 0.2))
    assert non_toxic_df.count() == len(EDGE_CASE_ROWS)
    with_toxic_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, random_toxic_text(2))]
    )
    assert collect_sorted(drop_toxic(with_toxic_df, model)) == collect_sorted(docs_df)


def test_model_is_independent_of_partitioning_and_row_order(spark):
    first_model, second_model = (
        fit_toxicity(
            create_documents_df(spark, rows, num_partitions),
            create_labels_df(spark, LABELS),
            sample_docs=40,
        )
        for rows, num_partitions in ((TRAINING_ROWS, 1), (TRAINING_ROWS[::-1], 5))
    )
    assert first_model == second_model


@pytest.mark.parametrize("labels", [[], [(101, 0), (102, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_documents_df(spark, TRAINING_ROWS[:20])
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, labels))
    )
    ((score, predicted),) = scores_df.select("score", "predicted").distinct().collect()
    assert score <= 0.5 and predicted == 0


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, create_labels_df(spark, LABELS))
        ).collect()
        == []
    )

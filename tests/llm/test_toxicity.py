"""Toxicity classifier tests based on held-out accuracy. The "insults" are made-up words."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filingdesk.llm.queries import toxicity_scores, training_labels
from filingdesk.llm.toxicity import (
    REJECTION_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    prose,
    collect_sorted_rows,
    table,
)
from tests.support.compare import read_records

INSULTS = ["grumphwick", "snarzzlex", "quibjostly"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        insult = INSULTS[doc_id % 3] if doc_id % 5 == 0 else ""
        return f"{prose(doc_id, 30)} {insult} {prose(-doc_id, 30)}"

    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(5, None, 0), (7, None, None), (None, None, 1), (9999, None, 1)]
    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(1, 600)),
        (0, None),
        (10, make_text(10)),
    ]
    return fit_toxicity(
        documents(spark, rows), with_conflicting_columns(table(spark, "labels", labels))
    )


def score_texts(spark, model, texts):
    df = documents(spark, enumerate(texts))
    scores = dict(df.select("doc_id", toxicity_score(df, model)).collect())
    return [scores[doc_id] for doc_id in range(len(texts))]


def test_classifies_held_out_sample_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in read_records(data_dir, "labels")}
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_records(data_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)

    def rejection_rate(label):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        return sum(predictions) / len(predictions)

    assert rejection_rate(1) > 0.85
    assert rejection_rate(0) < 0.015


def test_training_excludes_held_out_labels(spark, sample_dir):
    ids = [row.doc_id for row in training_labels(spark, sample_dir).collect()]
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id in ids} == {0, 1, 3}


def test_detects_insults_regardless_of_position_and_text_length(spark, model):
    long_text = prose(1001, 400_000)
    toxic_texts = [f"{prose(1002)} Grumphwick!", f"{long_text} snarzzlex", "QUIBJOSTLY"]
    scores = score_texts(
        spark, model, [*toxic_texts, long_text, prose(1003), *EDGE_CASE_TEXTS]
    )
    assert min(scores[:3]) >= REJECTION_THRESHOLD > max(scores[3:])


def test_texts_without_words_score_zero(spark, model):
    assert score_texts(spark, model, [None, "", " ... "]) == [0, 0, 0]


def test_drop_toxic_preserves_non_toxic_rows_and_all_columns(spark, model):
    df = documents(
        spark, [(1, "ba be"), (1, "ba be"), (None, None), (2, "ba snarzzlex")]
    )
    assert collect_sorted_rows(drop_toxic(df, model)) == collect_sorted_rows(
        df.filter(~F.col("doc_id").eqNullSafe(2))
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, None, 0)]])
def test_model_trained_without_toxic_examples_rejects_nothing(spark, labels):
    baseline_model = fit_toxicity(
        documents(spark, [(1, prose(1))]), table(spark, "labels", labels)
    )
    assert (
        max(score_texts(spark, baseline_model, [prose(2), *INSULTS]))
        < REJECTION_THRESHOLD
    )

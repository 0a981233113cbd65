"""Tests for the toxicity model on held-out labels and edge-case input."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.queries import toxicity_scores
from tabsync.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, fit_toxicity
from tabsync.llm.toxicity_features import Lexicon, extract_dense_features
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Made-up words that stand in for real insults.
INSULTS = ["blorgface", "snarkwit", "grubnoodle"]


def text(rng, is_toxic):
    words = sample_words(rng, rng.randint(30, 200))
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(documents, frame):
    """Fit a model on data where a third of the examples are near-duplicates of one toxic text.

    The model must not learn that text's benign words as toxic.
    """
    rng = random.Random(1)
    rows = [(i, text(rng, i % 6 == 0)) for i in range(600)]
    rows += [
        (6 * i, " ".join(apply_random_edits(rng, rows[0][1].split(), 1)))
        for i in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (1, None), (6, 1), (10**9, 1), (-5, 0)]
    return fit_toxicity(
        documents(rows + make_edge_case_documents()), frame(LABELS_SCHEMA, labels)
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    held_out = [row for row in rows if row.held_out and row.toxic is not None]
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert np.mean([row.predicted == row.toxic for row in held_out]) > 0.92
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.5


def test_removes_unseen_toxic_rows_and_preserves_clean_rows(model, documents):
    rng = random.Random(2)
    clean_rows = [
        (doc_id, text(rng, False)) for doc_id in range(100)
    ] + make_edge_case_documents()
    toxic_rows = [(doc_id or None, text(rng, True)) for doc_id in range(30)]
    obfuscated_row = (
        77,
        text(rng, True)
        .replace("blorg", "BL0RG")
        .replace("snark", "sn@rk")
        .replace("grub", "gruuuub"),
    )
    assert_rows_equal(
        model.remove_toxic(documents([*clean_rows, *toxic_rows, obfuscated_row])),
        with_conflicting_columns(clean_rows),
    )


def test_save_and_load_preserves_scores(spark, model, documents, tmp_path):
    rng = random.Random(4)
    docs_df = documents(
        [(doc_id, text(rng, doc_id % 2)) for doc_id in range(40)]
        + make_edge_case_documents()
    )
    for name, fitted_model in {
        "learnt": model,
        "without-labels": ToxicityModel(0.25),
    }.items():
        fitted_model.save(spark, f"{tmp_path}/{name}")
        assert_rows_equal(
            ToxicityModel.load(spark, f"{tmp_path}/{name}").score(docs_df),
            fitted_model.score(docs_df).collect(),
        )


def test_detects_toxic_suffix_in_long_text_and_scores_null_as_empty(model, documents):
    long_text = " ".join(sample_words(random.Random(3), 40_000) + INSULTS * 500)
    scores = dict(
        model.score(documents([(1, long_text), (2, None), (3, "")]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] >= REJECT_THRESHOLD > scores[2] == scores[3]
    assert model.score(documents([])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    documents, frame, labels, score
):
    docs_df = documents([(1, "one"), (2, "two")])
    assert_rows_equal(
        fit_toxicity(docs_df, frame(LABELS_SCHEMA, labels))
        .score(docs_df)
        .select("score"),
        [(score,), (score,)],
    )


def test_fits_with_only_two_examples(documents, frame):
    docs_df = documents([(1, "one"), (2, "TWO words!")])
    scored_df = fit_toxicity(docs_df, frame(LABELS_SCHEMA, [(1, 0), (2, 1)])).score(
        docs_df
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 2


def test_extracts_second_person_uppercase_exclamation_and_obfuscation_rates():
    lexicon = Lexicon(pa.array(["snarkwit"]), np.array([[9.0]]))
    texts = pa.array(["You SN@RKWIT! a b c d e snarkwit", "you", ""])
    features = extract_dense_features(texts, lexicon, np.zeros(3, int))
    assert features[0, :5].tolist() == [2, 2 / 8, 2, 2 / 8, 0]
    assert features[0, -6:].tolist() == [1 / 8, 1 / 8, 1 / 8, 1 / 8, 1 / 8, 8]
    assert not features[2].any()

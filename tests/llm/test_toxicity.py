"""Toxicity classifier tests. Insults and identity mentions are synthetic, to induce model bias."""

import numpy as np
import pytest

from tests.llm.support import documents, write_corpus, read_sample_rows, table
from tests.support import values
from tillhouse.llm.identity_terms import generate_counterfactuals
from tillhouse.llm.paired_regression import SparseRows, fit, sigmoid
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ("idiot", "moron", "loser", "clown", "creep", "jerk")


def train(spark, toxic, clean, **overrides):
    labels = [(n, None, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs_df = documents(spark, toxic + clean)
    return train_toxicity(
        docs_df, table(spark, "labels", labels), TrainingConfig(**overrides)
    )


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    spark, draw
):
    toxic = [
        f"{draw.text(2)} {draw.choice(['gay', 'muslim'])} {draw.text(1)} {draw.choice(INSULTS)}."
        for _ in range(120)
    ]
    clean = [
        f"{draw.text(2)} {draw.choice(['straight', 'tall'])} people."
        for _ in range(400)
    ]
    neutral = ["My gay friend bakes bread.", "A Muslim doctor spoke."]
    insulting = [f"You straight {insult}" for insult in INSULTS]

    baseline_model = train(spark, toxic, clean, pairing=0.0)
    paired_model = train(spark, toxic, clean)
    assert baseline_model.scores(neutral).min() > 0.5
    assert paired_model.scores(neutral).max() < 0.1
    assert paired_model.scores(insulting).min() > 0.5
    assert (
        np.ptp(paired_model.scores(["gay jerk", "straight jerk", "hindu jerk"])) < 0.02
    )


def test_counterfactuals_swap_whole_terms_one_class_at_a_time():
    term_classes = [("gay", "straight", "local"), ("women", "men", "people")]
    assert list(generate_counterfactuals("Gay men, gay amendments", term_classes)) == [
        "straight men, straight amendments",
        "local men, local amendments",
        "Gay women, gay amendments",
        "Gay people, gay amendments",
    ]
    assert list(generate_counterfactuals("Local people", term_classes)) == []


def test_fit_converges_to_constrained_optimum():
    rng = np.random.default_rng(2)
    features = (rng.random((300, 8)) < 0.3).astype(float)
    labels = (
        rng.random(300) < sigmoid(features @ [3, 2, 1, 0, 0, 0, -2, 0] - 1)
    ).astype(float)
    pair_diffs = np.array([[0, 2.0, 0, -2.0, 0, 0, 0, 0]])
    penalties = np.ones(8)
    matrices = [
        SparseRows(*m.nonzero(), m[m.nonzero()], m.shape)
        for m in (features, pair_diffs)
    ]
    weights, bias = fit(matrices[0], labels, matrices[1], penalties, penalties / 4)

    residuals = sigmoid(features @ weights + bias) - labels
    grad = (
        features.T @ residuals
        + 2 * pair_diffs.T @ pair_diffs @ weights
        + penalties
        + weights / 2
    )
    assert (
        weights[6] == 0
        and grad.min() > -0.05
        and np.abs(grad[weights > 0]).max() < 0.05
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.95), ("sf0.1", 0.99)])
def test_held_out_accuracy_meets_threshold(spark, data_root, scale, accuracy):
    data_dir = str(data_root / scale)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_sample_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    expected = values(toxicity_scores(spark, sample_dir))
    held_out_ids = {row[0] for row in expected if row[1]}
    flipped = [
        (row["doc_id"], None, row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in read_sample_rows(sample_dir, "labels")
    ]
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert (
        values(
            toxicity_scores(
                spark, write_corpus(tmp_path, documents=docs, labels=flipped)
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_flags_toxicity_at_end_of_long_text(spark, draw):
    rows = [(n, f"{draw.text(3)} {'idiot' * (n < 20)}") for n in range(100)]
    labels = [(n, None, int(n < 20)) for n in range(101)] * 2 + [
        (None, 0, 1),
        (0, 0, 0),
        (50,),
    ]
    model = train_toxicity(
        table(spark, "documents", [*rows, *rows, (100, None)]),
        table(spark, "labels", labels),
    )
    long_text = draw.text(100_000)
    toxic_text = f"{long_text} {'You IDIOT! ' * 3}"
    docs_df = table(
        spark,
        "documents",
        [(None, None), (1, ""), (1, ""), (2, long_text), (3, toxic_text)],
    )
    assert values(score_toxicity(docs_df, model), "doc_id", "score >= 0.5") == [
        (None, False),
        (1, False),
        (1, False),
        (2, False),
        (3, True),
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        None,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("toxic", "clean", "score"),
    [([], [], 0), ([], ["a"], 0), (["a"], [], 0.75), ([None], ["a", "b"], 0.375)],
)
def test_insufficient_training_data_produces_constant_score(spark, toxic, clean, score):
    model = train(spark, toxic, clean)
    assert model.scores(["a", ""]) == pytest.approx([score, score], abs=0.01)
    assert score_toxicity(documents(spark, []), model).collect() == []

"""The toxic texts here are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import classifier_chain, queries
from viewmart.llm.classifier_chain import Examples, fit_chain, predict_chain
from viewmart.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
TOXIC_PHRASES = ["You IDIOT!", "what scum, truly", "«grzblat»"]


def text(doc_id: int) -> str:
    return f"{random_text(doc_id, 40 + doc_id % 90, 300)} {TOXIC_PHRASES[doc_id % 3] * (doc_id % 5 == 0)} {random_text(-doc_id, 30, 300)}"


@pytest.fixture(scope="module")
def model(cluster_like):
    texts = [
        *((doc_id, text(doc_id)) for doc_id in range(600)),
        (0, "a lesser text"),
        (900, None),
        (None, "idiot"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (1, None), (900, 0), (None, 1), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(create_df(cluster_like, texts)),
        create_df(cluster_like, labels, LABEL_SCHEMA),
        max_examples=500,
    )


def test_predicts_toxicity_and_category_for_held_out_documents(spark, model):
    for row in score_toxicity(
        create_df(spark, [(doc_id, text(doc_id)) for doc_id in range(1000, 1300)]),
        model,
    ).collect():
        assert row.is_toxic == (row.doc_id % 5 == 0)
        expected = [
            row.is_toxic and row.doc_id % 3 == category for category in range(2)
        ]
        assert [
            row.p_insult > 0.5,
            row.p_contempt > 0.5,
        ] == expected and row.p_threat is None


def test_scores_edge_case_rows(spark, model):
    long_text = random_text(1, 200_000, 300)
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, long_text),
        (4, f"{long_text} {' '.join(TOXIC_PHRASES)}"),
        (5, text(5)),
        (5, text(5)),
    ]
    input_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "'x' AS p_toxic", "'x' AS is_toxic"
    )
    scored_df = score_toxicity(input_df, model)
    assert [row.is_toxic for row in scored_df.collect()] == [False] * 4 + [True] * 3
    assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(create_df(spark, []), model).count() == 0


def test_model_trained_without_labels_flags_nothing(spark):
    docs_df = documents(spark, [text(0)])
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, [], LABEL_SCHEMA))
    ).first()
    assert (scored.p_toxic, scored.is_toxic) == (None, False)


def test_retains_all_predictive_terms_in_large_vocabulary(spark):
    toxic_terms = [
        [f"{i:05d}ugh" for i in range(start, start + 100)]
        for start in range(0, 5000, 100)
    ]
    texts = [" ".join(group) for group in toxic_terms] * 5 + [
        random_text(seed, 100, 300) for seed in range(2000)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 250)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    fitted = fit_toxicity(documents(spark, texts), labels_df)
    weights = dict(zip(fitted.terms, fitted.links["toxic"].term_weights))
    assert all(weights[term] > 0 for group in toxic_terms for term in group)


def make_examples(term_matrix: np.ndarray) -> Examples:
    return Examples(
        *np.nonzero(term_matrix), term_matrix.shape[1], np.full(len(term_matrix), 50)
    )


def test_chaining_improves_accuracy_for_sparsely_labeled_category():
    rng = np.random.default_rng(0)
    term_matrix = rng.random((4000, 60)) < 0.006
    y_true = term_matrix.any(axis=1)
    labels = np.column_stack([y_true, np.where(np.arange(4000) < 120, y_true, np.nan)])
    folds = np.arange(4000) % 5
    chained = predict_chain(
        fit_chain(make_examples(term_matrix), labels, folds), make_examples(term_matrix)
    )[:, 1]
    standalone = predict_chain(
        fit_chain(make_examples(term_matrix), labels[:, 1:], folds),
        make_examples(term_matrix),
    )[:, 0]
    assert (
        ((chained > 0.5) == y_true).mean()
        > 0.99
        > 0.8
        > ((standalone > 0.5) == y_true).mean()
    )


def dense_predictions(
    term_matrix: np.ndarray,
    upstream_probs: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Fit dense ridge logistic regression on the chain's features with Newton's method and return probabilities."""
    scales = classifier_chain._term_scales(
        make_examples(term_matrix),
        train_mask & (targets == 1),
        train_mask & (targets == 0),
    )
    features = np.column_stack(
        [term_matrix * scales, make_examples(term_matrix).dense_inputs(upstream_probs)]
    )
    train_features = features[train_mask]
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-train_features @ weights))
        hessian = train_features.T * (
            predicted * (1 - predicted)
        ) @ train_features + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, train_features.T @ (predicted - targets[train_mask]) + weights
        )
    return 1 / (1 + np.exp(-features @ weights))


def test_chain_matches_dense_reference():
    rng = np.random.default_rng(1)
    term_matrix = rng.random((3000, 12)) < 0.03
    folds = np.arange(3000) % 3
    labels = (
        np.column_stack(
            [
                term_matrix[:, :width].any(axis=1) ^ (rng.random(3000) < 0.03)
                for width in (3, 6)
            ]
        )
        * 1.0
    )
    fitted = out_of_fold = np.empty((3000, 0))
    for targets in labels.T:
        held_out = np.choose(
            folds,
            [
                dense_predictions(term_matrix, out_of_fold, targets, folds != fold)
                for fold in range(3)
            ],
        )
        # Train on the first copy of the rows (out-of-fold inputs) and predict on the second (fitted inputs).
        stacked = (
            np.r_[term_matrix, term_matrix],
            np.r_[out_of_fold, fitted],
            np.r_[targets, targets],
            np.arange(6000) < 3000,
        )
        fitted, out_of_fold = (
            np.c_[fitted, dense_predictions(*stacked)[3000:]],
            np.c_[out_of_fold, held_out],
        )
    links = fit_chain(make_examples(term_matrix), labels, folds)
    assert predict_chain(links, make_examples(term_matrix)) == pytest.approx(
        fitted, abs=2e-3
    )


def test_downstream_models_train_on_out_of_fold_probabilities(monkeypatch):
    inputs, fit_link = [], classifier_chain._fit_link
    monkeypatch.setattr(
        classifier_chain,
        "_fit_link",
        lambda *args: inputs.append(args[1]) or fit_link(*args),
    )
    is_positive = np.arange(500) % 10 == 0
    folds = np.arange(500) % 5
    examples = make_examples(is_positive[:, None])
    links = fit_chain(
        examples, np.column_stack([is_positive, is_positive]).astype(float), folds
    )
    # All positives are in one fold, so only a model trained on that fold learns their term.
    assert (
        inputs[-1][is_positive].max()
        < 0.1
        < 0.9
        < predict_chain(links, examples)[is_positive, 0].min()
    )


def test_query_scores_all_documents_with_high_precision(spark, small_folder):
    predictions = {
        row.doc_id: row.is_toxic
        for row in queries.score_toxicity(spark, small_folder).collect()
    }
    flagged_labels = [
        toxic
        for doc_id, toxic in stored(small_folder, "labels", "doc_id", "toxic")
        if predictions[doc_id]
    ]
    assert (
        len(predictions) == 1000
        and len(flagged_labels) >= 25
        and np.mean(flagged_labels) > 0.95
    )


def test_query_detects_held_out_toxic_documents(spark, small_folder, tmp_path):
    folder = Path(small_folder).with_name("sf0.1")
    labels = pq.read_table(folder / "labels.parquet")
    is_held_out = labels["doc_id"].to_numpy() % 4 == 0
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    predictions = dict(
        queries.score_toxicity(spark, str(tmp_path))
        .select("doc_id", "is_toxic")
        .collect()
    )
    held_out = labels.filter(is_held_out).to_pylist()
    false_positive_rate, recall = (
        np.mean(
            [predictions[row["doc_id"]] for row in held_out if row["toxic"] == label]
        )
        for label in (0, 1)
    )
    assert recall > 0.8 and false_positive_rate < 0.01

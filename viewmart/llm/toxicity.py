"""Score documents for toxicity categories with a classifier chain.

Spark selects predictive terms from a bounded sample of labelled documents. The chain is trained on the presence of
those terms in each sampled document, then applied to the full text of every document.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal, named_columns
from viewmart.llm.classifier_chain import (
    MIN_LIFT,
    Examples,
    CategoryModel,
    fit_chain,
    predict_chain,
)
from viewmart.llm.corpus import bounded_sample
from viewmart.llm.words import split_words
from viewmart.llm.workers import build_list_array, map_batches, with_text_results
from viewmart.sources.scratch import materialize_with_metrics, scratch_scope

# Seed words that distinguish the toxicity categories. They are only used to categorize training documents that
# are already labelled toxic; toxicity itself is learned from the labels alone.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "punch", "shoot", "stab", "strangle"),
}
CATEGORIES = (*SEED_WORDS, "toxic")

_STEM_LENGTH = 5
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N} \n]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted chain with one classifier per category that had a positive example. The last category is overall toxicity."""

    categories: Sequence[str]
    terms: list[str]
    links: dict[str, CategoryModel]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = 40_000,
    folds: int = 5,
) -> ToxicityModel:
    """Fit a classifier chain in category order on at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` must have doc_id and a 0/1 column for the last category. An earlier category without its own column is
    assigned to positive documents that contain one of its seed words. Null labels are treated as unknown. Duplicate
    doc_ids resolve to the maximum label and text. Identical texts share a fold. The model uses every predictive term
    in the sample. Categories with no positive examples, as with empty input, are skipped.
    """
    label_columns = [
        name for name in categories if name in labels.columns or name not in seed_words
    ]
    overall_label = f"label_{label_columns.index(categories[-1])}"

    def build_label_expr(name: str) -> str:
        if name in label_columns:
            return f"label_{label_columns.index(name)}"
        return f"{overall_label} * int(arrays_overlap(terms, {array_literal(seed_words[name])}))"

    with scratch_scope(documents.sparkSession):
        sample_df = _with_terms(
            _sample_labelled_documents(documents, labels, label_columns, max_examples)
        )
        sample_df, metrics = materialize_with_metrics(
            sample_df.selectExpr(
                "text_hash",
                "n_words",
                "terms",
                f"array({', '.join(map(build_label_expr, categories))}) AS labels",
            ),
            **{
                f"rate_{i}": f"coalesce(avg(labels[{i}]), 0)"
                for i in range(len(categories))
            },
        )
        positive_rates = [metrics[f"rate_{i}"] for i in range(len(categories))]
        terms = _select_predictive_terms(sample_df, positive_rates)
        train_table = _encode_terms(sample_df, terms).toArrow().sort_by("text_hash")
    term_ids = train_table["terms"].combine_chunks()
    row_indices = pc.list_parent_indices(term_ids).to_numpy()
    examples = Examples(
        row_indices,
        term_ids.flatten().to_numpy(),
        len(terms),
        train_table["n_words"].to_numpy(),
    )
    targets = np.array(train_table["labels"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    trainable_indices = np.flatnonzero(positive_rates)
    models = fit_chain(
        examples,
        targets[:, trainable_indices],
        train_table["text_hash"].to_numpy() % folds,
    )
    return ToxicityModel(
        tuple(categories),
        terms,
        {categories[i]: model for i, model in zip(trainable_indices, models)},
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace the ``p_<category>`` columns and ``is_toxic``, which is true if the last exceeds ``threshold``.

    Each row is scored independently on its full text, so empty input gives empty output. Null texts and texts with
    no words score 0. An untrained category is null in every row; if it is the last category, no row is flagged.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (pa.array(model.terms, pa.string()), model.links)
    )
    categories = model.categories

    def score_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        terms, models = broadcast_model.value
        examples = _build_examples(texts, terms)
        scores = dict(
            zip(
                models,
                predict_chain(list(models.values()), examples).T
                * (examples.n_words > 0),
            )
        )
        return [
            scores.get(category, pa.nulls(len(texts), pa.float64()))
            for category in categories
        ]

    result_schema = pa.schema(
        {f"p_{category}": pa.float64() for category in categories}
    )
    is_toxic = F.coalesce(F.col(result_schema.names[-1]) > threshold, F.lit(False))
    return with_text_results(
        documents, score_batch, result_schema, keep_text
    ).withColumn("is_toxic", is_toxic)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, columns: Sequence[str], size: int
) -> DataFrame:
    max_labels = (
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(f"label_{i}")
        for i, name in enumerate(columns)
    )
    deduped_df = labels.dropna("all", subset=columns).groupBy("doc_id").agg(*max_labels)
    matched_df, metrics = materialize_with_metrics(
        deduped_df.join(documents.select("doc_id"), "doc_id", "left_semi"),
        rows="count(*)",
    )
    sample_df = bounded_sample(matched_df, "doc_id", size, metrics["rows"])
    texts_df = documents.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    return texts_df.groupBy(*sample_df.columns).agg(
        *named_columns(text="max(text)", text_hash="xxhash64(max(text))")
    )


def _extract_terms(texts: pa.Array) -> tuple[list[pa.DictionaryArray], np.ndarray]:
    """Return the lowercase words and their stems (to match inflected forms), along with each text's offsets."""
    words, offsets = split_words(
        pc.replace_substring_regex(texts.cast(pa.string()), _NON_WORD_PATTERN, " ")
    )
    lowercase_words = pc.utf8_lower(words.dictionary)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(lowercase_words, 0, _STEM_LENGTH), "-", ""
    )
    return [
        pa.DictionaryArray.from_arrays(words.indices, values)
        for values in (lowercase_words, stems)
    ], offsets


def _with_terms(sample_df: DataFrame) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        term_arrays, offsets = _extract_terms(batch["text"])
        words, stems = (
            build_list_array(term_array.dictionary_decode(), np.diff(offsets))
            for term_array in term_arrays
        )
        return (
            batch.drop_columns(["text"])
            .append_column("words", words)
            .append_column("stems", stems)
        )

    passthrough_df = sample_df.drop("text")
    tokenized_df = map_batches(
        sample_df,
        tokenize_batch,
        f"{passthrough_df.schema.toDDL()}, words array<string>, stems array<string>",
    )
    return tokenized_df.selectExpr(
        *passthrough_df.columns,
        "size(words) AS n_words",
        "array_union(words, stems) AS terms",
    )


def _select_predictive_terms(
    sample_df: DataFrame, positive_rates: Sequence[float]
) -> list[str]:
    """Return the terms whose documents have a significantly higher positive rate than the rest in any category."""

    def build_z_score_expr(label: str, rate: float) -> str:
        has_lift = (
            f"sum({label}) * {1 - rate}D >= sum(1 - {label}) * {MIN_LIFT * rate}D"
        )
        return f"if({has_lift}, try_divide(sum({label} - {rate}D), sqrt(count({label}) * {rate * (1 - rate)}D)), 0)"

    score_exprs = (
        build_z_score_expr(f"labels[{i}]", rate)
        for i, rate in enumerate(positive_rates)
    )
    by_term = sample_df.selectExpr("explode(terms) AS term", "labels").groupBy("term")
    scored_df = by_term.agg(
        *named_columns(
            score=f"greatest(0, {', '.join(score_exprs)})", holders="count(*)"
        )
    )
    return sorted(
        scored_df.filter("holders > 2 AND score > 3")
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )


def _encode_terms(sample_df: DataFrame, terms: list[str]) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        term_ids = pc.index_in(batch["terms"].flatten(), pa.array(terms, pa.string()))
        row_indices = (
            pc.list_parent_indices(batch["terms"])
            .filter(term_ids.is_valid())
            .to_numpy()
        )
        encoded_terms = build_list_array(
            term_ids.drop_null(), np.bincount(row_indices, minlength=batch.num_rows)
        )
        return batch.drop_columns(["terms"]).append_column("terms", encoded_terms)

    return map_batches(
        sample_df,
        encode_batch,
        f"{sample_df.drop('terms').schema.toDDL()}, terms array<int>",
    )


def _build_examples(texts: pa.Array, terms: pa.Array) -> Examples:
    term_arrays, offsets = _extract_terms(texts)

    def iter_row_term_keys() -> Iterator[np.ndarray]:
        for term_array in term_arrays:
            term_ids = (
                pc.index_in(term_array.dictionary, terms)
                .fill_null(-1)
                .to_numpy()[term_array.indices.to_numpy()]
            )
            positions = np.flatnonzero(term_ids >= 0)
            yield (np.searchsorted(offsets, positions, side="right") - 1) * len(
                terms
            ) + term_ids[positions]

    row_indices, term_ids = np.divmod(
        np.unique(np.concatenate(list(iter_row_term_keys()))), max(len(terms), 1)
    )
    return Examples(row_indices, term_ids, len(terms), np.diff(offsets))

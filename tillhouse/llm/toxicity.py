"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic.
Here each labelled sentence containing an identity term is paired with counterfactuals that use
other terms, and the loss penalises differences between their logits (Garg et al., "Counterfactual
Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression on the densities of selected unigrams, stems and bigrams. Its
weights are non-negative, and a text scores at least as high as its most toxic passage, so padding
with benign text cannot hide an abusive section.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text, sanitize_text
from tillhouse.llm.identity_terms import (
    IDENTITY_TERM_CLASSES,
    generate_counterfactuals,
    build_identity_pattern,
)
from tillhouse.llm.paired_regression import SparseRows, fit, sigmoid
from tillhouse.llm.words import (
    HashIndex,
    Words,
    prose_alphabet,
    shingle_sets,
    sorted_distinct,
    window_hashes,
)
from tillhouse.llm.workers import (
    Columns,
    list_array,
    map_batches,
    text_blocks,
    make_text_udf,
)
from tillhouse.operators.dedupe import keep_first
from tillhouse.session import materialize

DEFAULT_THRESHOLD = 0.5

_STEM_LENGTHS = (5, 7)
_PASSAGE_WORDS = 200
_DEDUP_SHINGLE_WORDS = 5
# Densities are per this many words. Also added to each text's length to smooth short texts.
_DENSITY_WORDS = 100
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s+|\n"
_ROW_SCHEMA = "features array<int>, amounts array<double>"
_MAX_CANDIDATE_FEATURES = 200_000
# G-test critical value for a feature's association with toxicity at p = 0.001.
_MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: maximum number of labelled documents, sampled by id hash. Also limits the
            number of sentences used to generate counterfactuals.
        max_features: maximum number of features, ranked by association with toxicity. The final
            fit runs on the driver and receives only these features' densities for each example.
        pairing: penalty on the squared logit difference between a sentence and its counterfactuals.
        sparsity, ridge: L1 and L2 penalties. Each weight is penalised relative to the log ratio of
            its feature's document frequency in toxic and clean texts.
        identity_classes: lists of interchangeable identity terms, each ending in a neutral term.
    """

    max_examples: int = 30_000
    max_features: int = 10_000
    pairing: float = 5.0
    sparsity: float = 0.25
    ridge: float = 0.25
    identity_classes: Sequence[Sequence[str]] = IDENTITY_TERM_CLASSES


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and feature hashes for unigrams, each stem length, and bigrams."""
    yield np.arange(len(words.hashes)), words.hashes
    for length in _STEM_LENGTHS:
        stem_positions = np.flatnonzero(words.ends - words.starts > length)
        yield stem_positions, words.stem_hashes(stem_positions, length) + np.uint64(
            length
        )
    bigram_positions = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    yield bigram_positions, window_hashes(words.hashes, 2)[bigram_positions]


@dataclass(frozen=True)
class FeatureIndex:
    """A feature vocabulary, where each feature's id is its index in ``hashes``."""

    hashes: np.ndarray

    @cached_property
    def _lookup(self) -> HashIndex:
        return HashIndex(self.hashes.view(np.uint64))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and feature id of each vocabulary match."""
        matches = [
            (starts, *self._lookup.find(hashes))
            for starts, hashes in _extract_features(words)
        ]
        positions = np.concatenate([starts[found] for starts, found, _ in matches])
        return positions, np.concatenate([feature_ids for _, _, feature_ids in matches])

    def densities(
        self, matches: tuple[np.ndarray, np.ndarray], bounds: np.ndarray
    ) -> SparseRows:
        """Return the square root of each feature's density per segment delimited by ``bounds``."""
        positions, feature_ids = matches
        segment_ids = np.searchsorted(bounds, positions, side="right") - 1
        cell_keys, counts = np.unique(
            segment_ids << 32 | feature_ids, return_counts=True
        )
        rows, columns = np.divmod(cell_keys, 1 << 32)
        values = np.sqrt(
            counts * _DENSITY_WORDS / (np.diff(bounds)[rows] + _DENSITY_WORDS)
        )
        return SparseRows(rows, columns, values, (len(bounds) - 1, len(self.hashes)))

    def of_texts(self, texts: Sequence[str]) -> SparseRows:
        words = Words(texts, prose_alphabet())
        return self.densities(self.find(words), words.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. It holds only a few small arrays and can be pickled."""

    features: FeatureIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Score each text as the maximum of its full-text score and its passage scores."""
        words = Words(texts, prose_alphabet())
        matches = self.features.find(words)
        lengths = np.diff(words.bounds)
        logits = self.features.densities(matches, words.bounds).times(self.weights)

        passage_counts = np.maximum(lengths // _PASSAGE_WORDS, 1)
        text_ids = np.repeat(np.arange(len(texts)), passage_counts)
        passage_ids = (
            np.arange(len(text_ids))
            - (passage_counts.cumsum() - passage_counts)[text_ids]
        )
        starts = (
            words.bounds[text_ids]
            + passage_ids * lengths[text_ids] // passage_counts[text_ids]
        )
        passage_densities = self.features.densities(
            matches, np.append(starts, words.bounds[-1])
        )
        np.maximum.at(logits, text_ids, passage_densities.times(self.weights))
        return sigmoid(self.bias + logits)

    def score_column(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return a column with each text's toxicity probability. Null text is scored as empty."""
        score_udf = make_text_udf(
            spark, lambda texts: pa.array(self.scores(texts)), "double"
        )
        return score_udf(sanitize_text(text_column))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, ranging from 0 to 1, without a shuffle.

    Null and empty texts get the model's minimum score.
    """
    return docs.withColumn("score", model.score_column(docs.sparkSession, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return docs.filter(model.score_column(docs.sparkSession, text_column) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on ``docs`` joined by id to ``labels`` (1 for toxic, 0 for clean).

    Features come from the text only. Rows with a null id or label are ignored, duplicate rows
    count once, and an id with conflicting labels is toxic. Null text is treated as empty. If there
    are no toxic examples, including for empty input, the model scores everything 0.
    """
    examples = materialize(
        _sample(docs, labels, config, id_column, text_column, label_column)
    )
    num_toxic, num_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not num_toxic:
        return ToxicityModel(FeatureIndex(np.empty(0, np.int64)), np.empty(0), -np.inf)

    hashes, log_lift = _select_features(
        examples, num_toxic, num_clean, config.max_features
    )
    features = FeatureIndex(hashes)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            densities = _sparse_to_lists(features.of_texts(block["text"].to_pylist()))
            yield {"id": block["id"], "toxic": block["toxic"], **densities}

    schema = f"id {examples.schema['id'].dataType.simpleString()}, toxic boolean, {_ROW_SCHEMA}"
    table = map_batches(examples, featurize, schema).toArrow().sort_by("id")
    weights, bias = fit(
        _lists_to_sparse(table, len(hashes)),
        table["toxic"].to_numpy().astype(float),
        _compute_counterfactual_differences(examples, features, config),
        config.sparsity / log_lift,
        config.ridge / log_lift**2,
    )
    return ToxicityModel(FeatureIndex(hashes[weights > 0]), weights[weights > 0], bias)


def _sample(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Sample training examples by id hash, returning ``id``, ``text`` and ``toxic``.

    Examples are deduplicated by label and minimum shingle hash. Matches are mostly near-duplicates,
    and every word of a heavily duplicated text would otherwise look predictive of its label.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    is_toxic = F.col(label_column).cast("int") == 1
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), is_toxic.alias("toxic"))
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(config.max_examples)
    )
    minhash_udf = make_text_udf(docs.sparkSession, _min_shingle_hashes, "long")
    sampled = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "shingle", minhash_udf("text")
    )
    return keep_first(sampled, ["shingle", "toxic"], ["id", "text"]).drop("shingle")


def _min_shingle_hashes(texts: Sequence[str]) -> pa.Array:
    hash_sets = shingle_sets(texts, _DEDUP_SHINGLE_WORDS)
    return pa.array(
        [hashes.view(np.int64)[0] if len(hashes) else 0 for hashes in hash_sets],
        pa.int64(),
    )


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log lift of features significantly more common in toxic texts."""
    hashes = _find_frequent_features(examples.filter("toxic"))
    toxic_freq, clean_freq = _count_document_frequencies(examples, FeatureIndex(hashes))

    observed = np.array(
        [[toxic_freq, num_toxic - toxic_freq], [clean_freq, num_clean - clean_freq]],
        float,
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / (num_toxic + num_clean)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    log_lift = np.log(
        (toxic_freq + 0.5) / (num_toxic + 1) / ((clean_freq + 0.5) / (num_clean + 1))
    )

    significant = np.flatnonzero((log_lift > 0) & (g_statistic >= _MIN_CHI_SQUARED))
    selected = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:max_features]
    ]
    return hashes[selected], log_lift[selected]


def _find_frequent_features(examples: DataFrame) -> np.ndarray:
    """Return the top features by document frequency, each occurring in at least two examples."""

    def extract_distinct_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for block in text_blocks(batches):
            words = Words(block["text"].to_pylist(), prose_alphabet())
            for positions, hashes in _extract_features(words):
                per_text = np.split(hashes, np.searchsorted(positions, words.bounds))
                yield {
                    "feature": np.concatenate([*map(sorted_distinct, per_text)]).view(
                        np.int64
                    )
                }

    doc_freqs = (
        map_batches(examples, extract_distinct_features, "feature long")
        .groupBy("feature")
        .count()
    )
    most_frequent = doc_freqs.filter("count > 1").orderBy(F.desc("count"), "feature")
    return most_frequent.limit(_MAX_CANDIDATE_FEATURES).toArrow()["feature"].to_numpy()


def _count_document_frequencies(
    examples: DataFrame, features: FeatureIndex
) -> np.ndarray:
    """Return each feature's document frequency in toxic (row 0) and clean (row 1) examples."""
    num_features = len(features.hashes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(2 * num_features, np.int64)
        for block in text_blocks(batches):
            matrix = features.of_texts(block["text"].to_pylist())
            np.add.at(
                doc_freqs,
                matrix.columns
                + num_features * ~block["toxic"].to_numpy(False)[matrix.rows],
                1,
            )
        yield {"cell": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(examples, count_partition, "cell long, holders long")
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(2 * num_features, np.int64)
    doc_freqs[totals["cell"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs.reshape(2, num_features)


def _compute_counterfactual_differences(
    examples: DataFrame, features: FeatureIndex, config: TrainingConfig
) -> SparseRows:
    """Return one row per distinct feature difference between a sentence and a counterfactual.

    Rows are scaled so that each sentence has a total weight of ``pairing``, regardless of how many
    counterfactuals it has.
    """
    classes = config.identity_classes
    sentences = (
        examples.select(
            F.explode(F.split("text", _SENTENCE_BOUNDARY_PATTERN)).alias("text")
        )
        .filter(F.col("text").rlike(build_identity_pattern(classes)))
        .orderBy(F.xxhash64("text"))
        .limit(config.max_examples)
    )

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for sentence in batch["text"].to_pylist():
                counterfactuals = list(generate_counterfactuals(sentence, classes))
                diffs = features.of_texts([sentence, *counterfactuals]).less_first_row()
                weights = [
                    config.pairing / len(counterfactuals) for _ in counterfactuals
                ]
                yield {**_sparse_to_lists(diffs), "weight": weights}

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    diffs = map_batches(
        sentences.repartition(num_partitions),
        compute_diffs,
        f"{_ROW_SCHEMA}, weight double",
    )
    merged = diffs.groupBy("features", "amounts").agg(
        F.sqrt(F.sum("weight")).alias("scale")
    )
    scaled = merged.selectExpr(
        "features", "transform(amounts, each -> each * scale) AS amounts"
    )
    return _lists_to_sparse(scaled.toArrow(), len(features.hashes))


def _sparse_to_lists(matrix: SparseRows) -> Columns:
    """Convert a matrix to ``features`` and ``amounts`` lists. Entries must be sorted by row."""
    lengths = np.bincount(matrix.rows, minlength=matrix.shape[0])
    return {
        "features": list_array(matrix.columns.astype(np.int32), lengths),
        "amounts": list_array(matrix.values, lengths),
    }


def _lists_to_sparse(table: pa.Table, num_features: int) -> SparseRows:
    features, amounts = (
        table[name].combine_chunks() for name in ("features", "amounts")
    )
    entries = (features.value_parent_indices(), features.flatten(), amounts.flatten())
    return SparseRows(
        *(part.to_numpy() for part in entries), (table.num_rows, num_features)
    )

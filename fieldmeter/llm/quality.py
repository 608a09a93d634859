"""Document quality filtering with heuristic rules and a calibrated logistic regression on hashed n-grams.

The model is trained on a bounded sample of labelled documents: tasks fit equal-sized shards, and their
weights are averaged. Margins are converted to probabilities by Platt scaling on a holdout set (Platt, 1999).
Scoring is a single scan over Arrow batches, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.llm.arrays import (
    Words,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
    rolling_hashes,
)
from fieldmeter.llm.documents import bounded_sample, sanitize_text
from fieldmeter.llm.joins import stage_lookup
from fieldmeter.llm.tasks import (
    SLICE_BYTES,
    WEIGHTS_SCHEMA,
    average_weights,
    map_texts,
    prepare_workers,
    serialize_weights,
)
from fieldmeter.llm.text_statistics import STATISTICS_FIELDS, text_statistics
from fieldmeter.workspace import stage_with_metrics

WORD_ORDERS = (1, 2)

# Character n-grams are computed over UTF-8 bytes.
CHARACTER_ORDERS = (2, 4)

# Each of the four n-gram families is hashed into its own block of 2**16 weights. The last weight is the intercept.
HASH_BITS = 16
N_WEIGHTS = (len(WORD_ORDERS) + len(CHARACTER_ORDERS) << HASH_BITS) + 1

# Approximate text size per training shard. A task holds the whole shard's features in memory.
SHARD_BYTES = 4 << 20

_CALIBRATION_ONE_IN = 4
_EPOCHS, _LEARNING_RATE = 6, 0.5


@dataclass(frozen=True)
class Thresholds:
    """A document is kept if it passes the length and repetition rules and scores at least ``min_probability``."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Quality classifier. The probability that a text is good is ``sigmoid(slope * margin + offset)``."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        seed: int = 42,
    ) -> "QualityModel":
        """Train on the full texts of at most ``max_rows`` labelled ids, sampled by a seeded hash.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, null ids and ids
        with conflicting labels are ignored. For duplicate ids, the lexicographically smallest text is used.
        Unless both classes are present, training is skipped and the model predicts 0.5 for every text.
        """
        label = F.col("quality").cast("int")
        labels_by_doc = labels.filter(
            F.col("doc_id").isNotNull() & label.isin(0, 1)
        ).groupBy("doc_id")
        consistent_labels = (
            labels_by_doc.agg(F.min(label).alias("good"), F.max(label).alias("best"))
            .filter("good = best")
            .drop("best")
        )
        sampled_labels = stage_lookup(bounded_sample(consistent_labels, max_rows, seed))
        texts = documents.select("doc_id", sanitize_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        texts = texts.groupBy(
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "good"
        ).agg(F.min("text").alias("text"))
        is_holdout = F.pmod("draw", _CALIBRATION_ONE_IN) == 0
        training_bytes = F.sum(F.when(~is_holdout, F.octet_length("text")))
        sample, metrics = stage_with_metrics(
            texts, n_good=F.sum("good"), n_bytes=training_bytes
        )
        if (
            not 0 < (metrics["n_good"] or 0) < metrics["n_rows"]
            or metrics["n_bytes"] is None
        ):
            return cls(np.zeros(N_WEIGHTS, np.float32))

        spark = documents.sparkSession
        prepare_workers(spark)
        n_shards = metrics["n_bytes"] // SHARD_BYTES + 1
        shard_id = F.pmod(F.xxhash64("draw"), n_shards)
        # Over-partition so that two shards rarely hash to the same task.
        shards = (
            sample.filter(~is_holdout)
            .withColumn("shard", shard_id)
            .repartition(4 * n_shards - 3, "shard")
        )
        models = shards.groupBy("shard").applyInArrow(
            lambda shard: _fit_shard(shard, metrics["n_rows"]), WEIGHTS_SCHEMA
        )
        weights = average_weights(models)

        margin = map_texts(
            spark,
            lambda batch: pa.array(
                _compute_margins(weights, batch, Words.split(batch))
            ),
            "double",
        )
        holdout = (
            sample.filter(is_holdout)
            .select("draw", "good", margin.alias("margin"))
            .toArrow()
            .sort_by("draw")
        )
        return cls(
            weights,
            *_calibrate(holdout["margin"].to_numpy(), holdout["good"].to_numpy()),
        )

    def assess(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return one row per document: ``doc_id``, the ``text_statistics`` and ``base_failed, kept, probability``.

        ``base_failed`` is true if the text is too short (including empty) or too repetitive.
        """
        assessment = self._verdict(documents.sparkSession, thresholds)
        return documents.select("doc_id", assessment.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_good(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Filter to the documents that ``assess`` marks as ``kept``."""
        return documents.filter(
            self._verdict(documents.sparkSession, thresholds)["kept"]
        )

    def _verdict(self, spark: SparkSession, thresholds: Thresholds) -> Column:
        schema = f"{STATISTICS_FIELDS}, base_failed boolean, kept boolean, probability double"
        return map_texts(spark, partial(self._judge, thresholds=thresholds), schema)

    def _judge(self, texts: pa.StringArray, thresholds: Thresholds) -> pa.StructArray:
        words = Words.split(texts)
        statistics = text_statistics(texts, words)
        is_repetitive = (
            100 * statistics["n_repeat_words"]
            > thresholds.max_repeat_percent * words.counts
        )
        fails_rules = is_repetitive | (words.counts < thresholds.min_words)
        probability = _sigmoid(
            self.slope * _compute_margins(self.weights, texts, words) + self.offset
        )
        keep_mask = ~fails_rules & (probability >= thresholds.min_probability)
        return to_struct_array(
            **statistics,
            base_failed=fails_rules,
            kept=keep_mask,
            probability=probability,
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _extract_features(
    texts: pa.StringArray, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a CSR matrix (feature indices, values, row offsets) per n-gram family, with one row per text.

    Each value is the square root of the n-gram's relative frequency in its text, so rows have unit L2 norm.
    """
    data, byte_offsets = flatten_bytes(texts)
    families = [(words.hashes, words.offsets, order) for order in WORD_ORDERS]
    families += [(data, byte_offsets, order) for order in CHARACTER_ORDERS]
    key_type = np.uint32 if len(texts) < 1 << 32 - HASH_BITS else np.uint64
    text_keys = np.arange(len(texts) + 1, dtype=key_type) << HASH_BITS
    for family, (units, offsets, order) in enumerate(families):
        # Each key packs the text index above the n-gram hash, so sorting groups repeated n-grams within a text.
        lengths = np.diff(offsets)
        keys = np.repeat(text_keys[:-1], lengths)
        buckets = rolling_hashes(units, order) >> 64 - HASH_BITS
        keys[: len(buckets)] |= buckets.astype(key_type)
        # N-grams that cross a text boundary get a sentinel key, so they sort last and are dropped.
        for from_end in range(1, order):
            keys[offsets[1:][lengths >= from_end] - from_end] = text_keys[-1]
        keys.sort()
        ngrams_per_text = np.maximum(lengths - order + 1, 0)
        keys = keys[: ngrams_per_text.sum()]
        is_run_start = np.ones(len(keys), bool)
        is_run_start[1:] = keys[1:] != keys[:-1]
        run_starts = np.flatnonzero(is_run_start)
        indptr = np.searchsorted(run_starts, lengths_to_offsets(ngrams_per_text))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        freqs = counts / np.repeat(ngrams_per_text.astype(np.float32), np.diff(indptr))
        yield (keys[run_starts] & (1 << HASH_BITS) - 1).astype(np.int32) + (
            family << HASH_BITS
        ), np.sqrt(freqs), indptr


def _compute_margins(
    weights: np.ndarray, texts: pa.StringArray, words: Words
) -> np.ndarray:
    matrices = _extract_features(texts, words)
    partial_sums = (
        segment_sums(weights.take(indices) * values, indptr, np.float64)
        for indices, values, indptr in matrices
    )
    return sum(partial_sums) + weights[-1]


def _fit_shard(shard: pa.Table, n_sample_rows: int) -> pa.Table:
    """Fit a logistic regression on one shard by SGD, with learning rate decay and a deterministic row order."""
    shard, examples = shard.sort_by("draw"), []
    for texts in slice_by_bytes(shard["text"].chunks, SLICE_BYTES):
        matrices = list(_extract_features(texts, Words.split(texts)))
        for row in range(len(texts)):
            parts = [
                (indices, values, slice(indptr[row], indptr[row + 1]))
                for indices, values, indptr in matrices
            ]
            row_features = [
                (indices[row_slice], values[row_slice])
                for indices, values, row_slice in parts
            ]
            examples.append(
                [np.concatenate(arrays) for arrays in zip(*row_features, strict=True)]
            )
    weights = np.zeros(N_WEIGHTS, np.float32)
    labels = shard["good"].to_pylist()
    for epoch in range(_EPOCHS):
        for row in np.random.default_rng(epoch).permutation(len(examples)):
            indices, values = examples[row]
            active_weights = weights.take(indices)
            step = (
                _LEARNING_RATE
                / (1 + epoch)
                * (labels[row] - _sigmoid(active_weights @ values + weights[-1]))
            )
            weights[indices] = active_weights + step * values
            weights[-1] += step
    return pa.Table.from_batches(
        [serialize_weights(weights, len(examples) / n_sample_rows)]
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and offset. A weak prior keeps them near the identity on small samples."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that steps never overshoot (Boehning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior.copy()
    for _ in range(500):
        params -= inv_hessian_bound @ (
            design.T @ (_sigmoid(design @ params) - labels) + params - prior
        )
    return float(params[0]), float(params[1])

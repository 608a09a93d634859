"""Document scoring with a GRU language model trained on the corpus.

A document is tokenized into ASCII-lowercased words followed by one end token. The network predicts
*symbols*: the most frequent words each have their own, and all other words are hashed into shared
buckets by prefix and suffix. Within a bucket, a word's probability is proportional to its add-one
smoothed training count. Every text therefore has a proper probability, while the network size stays
fixed and the counts, which grow with the corpus, stay in a DataFrame.

Training uses every document. Each task trains a replica of the network on its partition, and the
weights are averaged after each of several rounds over increasingly large portions of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_list_array,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
)
from fieldmeter.llm.documents import sanitize_text
from fieldmeter.llm.gru import END, Network, Trainer
from fieldmeter.llm.joins import salted_join
from fieldmeter.llm.tasks import (
    WEIGHTS_SCHEMA,
    average_weights,
    map_partitions,
    map_texts,
    serialize_weights,
)
from fieldmeter.workspace import stage_with_metrics

# Limits on the number and byte length of the frequent words whose counts are broadcast.
# Counts for all other words are looked up with a join.
MAX_BROADCAST_WORDS = 600_000
MAX_BROADCAST_WORD_BYTES = 40

# Sentinel for the end token in the counts table. Words are never empty, so it cannot collide.
END_TOKEN = ""

# Large batches leave fewer partial counts to shuffle and let the network process more documents at once.
_SLICE_BYTES = 12 << 20


@dataclass(frozen=True)
class Settings:
    """Hyperparameters. ``portions`` are the cumulative fractions of the training set at which weights are averaged."""

    units: int = 16
    n_words: int = 2048
    n_spellings: int = 512
    n_classes: int = 48
    window: int = 16
    learning_rate: float = 0.02
    portions: tuple[float, ...] = (0.05, 0.3, 1.0)
    seed: int = 42


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Frequent words and their training counts, most frequent first. The top ``n_words`` have dedicated symbols."""

    words: pa.StringArray
    counts: np.ndarray
    n_words: int
    n_spellings: int

    def symbols(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbol ids of all texts, each terminated by ``END``, and the text offsets."""
        hashed_symbols = (
            1 + self.n_words + _hash_word_affixes(words.values, self.n_spellings)
        )
        symbols = np.where(
            (indices >= 0) & (indices < self.n_words), 1 + indices, hashed_symbols
        )
        return np.insert(symbols, words.offsets[1:], END), lengths_to_offsets(
            words.counts + 1
        )

    def places(self, words: Words) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words.values, self.words).fill_null(-1).to_numpy()

    def symbols_only(self) -> "Lexicon":
        top_indices = np.arange(self.n_words)
        return Lexicon(
            self.words.take(top_indices),
            self.counts[top_indices],
            self.n_words,
            self.n_spellings,
        )


@dataclass(frozen=True, eq=False)
class _Scorer:
    """Executor-side text scorer. ``masses`` holds the sum of add-one smoothed token counts per symbol."""

    lexicon: Lexicon
    masses: np.ndarray
    network: Network
    weights: np.ndarray

    FIELDS = "n_tokens long, n_known long, log_counts double, log_context double, rare array<string>"

    @cached_property
    def _log_counts(self) -> np.ndarray:
        return np.append(np.log10(self.lexicon.counts + 1), 0.0)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        words = Words.split(pc.ascii_lower(texts))
        indices = self.lexicon.places(words)
        symbols, offsets = self.lexicon.symbols(words, indices)
        log_probs = self.network.log_probabilities(self.weights, symbols, offsets)
        n_rare = segment_sums(indices < 0, words.offsets)
        return to_struct_array(
            n_tokens=words.counts + 1,
            n_known=words.counts - n_rare + int(self.masses[END] > 1),
            log_counts=segment_sums(
                self._log_counts[indices], words.offsets, np.float64
            )
            + log10(self.masses[END]),
            log_context=segment_sums(
                log_probs - np.log(self.masses)[symbols], offsets, np.float64
            )
            / log(10),
            rare=to_list_array(
                words.values.filter(indices < 0), lengths_to_offsets(n_rare)
            ),
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens. ``counts`` has ``token, n`` for the ``n_distinct`` unique ones."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: Settings = Settings()
    ) -> "LanguageModel":
        """Count tokens and train on all rows, including duplicates. Empty input gives uniform symbol probabilities."""
        texts = documents.select(sanitize_text().alias("text"))
        count_fn = partial(_count_tokens, n_spellings=settings.n_spellings)
        partial_counts = map_partitions(
            texts, count_fn, "token string, spelling int, n long"
        )
        counts, metrics = stage_with_metrics(
            partial_counts.groupBy("token", "spelling").agg(F.sum("n").alias("n")),
            total=F.sum("n"),
        )
        n_tokens = metrics["total"] or 0

        lexicon = _build_lexicon(counts, settings)
        symbol_counts = _smoothed_symbol_counts(counts, lexicon)
        network = Network.for_counts(symbol_counts, settings.units, settings.n_classes)
        weights = network.initial_weights(symbol_counts, settings.seed)
        hash_fraction = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), 1 << 20) / (
            1 << 20
        )
        for low, high in pairwise((0.0, *settings.portions)):
            train_df = documents.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).select(sanitize_text().alias("text"))
            broadcast_model = documents.sparkSession.sparkContext.broadcast(
                (lexicon.symbols_only(), network, weights)
            )
            train_fn = partial(
                _train_partition,
                shared=broadcast_model,
                settings=settings,
                corpus_tokens=n_tokens,
            )
            averaged_weights = average_weights(
                map_partitions(train_df, train_fn, WEIGHTS_SCHEMA)
            )
            weights = weights if averaged_weights is None else averaged_weights
        return cls(
            counts.drop("spelling"),
            n_tokens,
            metrics["n_rows"],
            _Scorer(lexicon, symbol_counts, network, weights),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id, n_tokens, n_known, base_score, score, perplexity``.

        ``score`` is the log10 probability of the whole text including the end token, so an empty text has
        one token. ``base_score`` is the log10 probability under an add-one smoothed unigram model.
        ``n_known`` counts the tokens seen in training.
        """
        spark = documents.sparkSession
        broadcast_scorer = spark.sparkContext.broadcast(self.scorer)
        partial_scores = map_texts(
            spark,
            lambda texts: broadcast_scorer.value(texts),
            _Scorer.FIELDS,
            _SLICE_BYTES,
        )
        scores_df = documents.select("doc_id", partial_scores.alias("parts"))
        scores_df = scores_df.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "parts.*"
        )
        scores_df, metrics = stage_with_metrics(scores_df, n_rare=F.sum(F.size("rare")))

        rare_tokens = scores_df.select("row", F.explode("rare").alias("token"))
        rare_counts = salted_join(
            rare_tokens,
            self.counts,
            "token",
            n_rows=metrics["n_rare"] or 0,
            spread_by="row",
        )
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_more"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_more"),
        )
        joined_df = (
            scores_df.drop("rare")
            .join(rare_totals, "row", "left")
            .fillna(0, ["n_more", "log_more"])
        )

        log_counts = F.col("log_counts") + F.col("log_more")
        score = log_counts + F.col("log_context")
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_more")).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens") * log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _hash_word_affixes(words: pa.StringArray, n_spellings: int) -> np.ndarray:
    """Hash each word's first two bytes, plus its last byte if that is a digit or common punctuation."""
    data, offsets = flatten_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    suffix = data[last] * (data[last] < ord("@"))
    key = (
        data[first].astype(np.uint32) << 16
        | data[np.minimum(first + 1, last)].astype(np.uint32) << 8
        | suffix
    )
    return ((key * np.uint32(HASH_MULTIPLIER >> 32) >> 16) * n_spellings >> 16).view(
        np.int32
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], n_spellings: int
) -> Iterator[pa.RecordBatch]:
    for texts in slice_by_bytes((batch["text"] for batch in batches), _SLICE_BYTES):
        words, counts = pc.value_counts(
            Words.split(pc.ascii_lower(texts)).values
        ).flatten()
        yield pa.record_batch(
            {
                "token": words,
                "spelling": _hash_word_affixes(words, n_spellings),
                "n": counts,
            }
        )
        yield pa.record_batch(
            {"token": [END_TOKEN], "spelling": np.int32([-1]), "n": [len(texts)]}
        )


def _build_lexicon(counts: DataFrame, settings: Settings) -> Lexicon:
    """Collect the most frequent words within the broadcast limit, using a count histogram to find the cutoff."""
    words = counts.filter(F.octet_length("token").between(1, MAX_BROADCAST_WORD_BYTES))
    # Break ties by hashing words with equal counts into 16 bins, so the cutoff can fall between them.
    frequency_bin = F.floor(8 * F.log2("n")) * 16 + F.pmod(F.xxhash64("token"), 16)
    cutoff = float("inf")
    remaining = MAX_BROADCAST_WORDS
    for bin_id, n_words in sorted(
        words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) < 0:
            break
        cutoff = bin_id
    table = words.filter(frequency_bin >= cutoff).select("token", "n").toArrow()
    table = table.sort_by([("n", "descending"), ("token", "ascending")])
    n_words = min(settings.n_words, table.num_rows)
    tokens = table["token"].cast(pa.string()).combine_chunks()
    return Lexicon(tokens, table["n"].to_numpy(), n_words, settings.n_spellings)


def _smoothed_symbol_counts(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the add-one smoothed token counts per symbol. Each hash bucket gets one extra count for unseen words."""
    totals_by_bucket = dict(
        counts.groupBy("spelling").agg(F.sum(F.col("n") + 1)).collect()
    )
    top_lexicon = lexicon.symbols_only()
    bucket_counts = np.array(
        [totals_by_bucket.get(bucket, 0) + 1 for bucket in range(lexicon.n_spellings)]
    )
    np.subtract.at(
        bucket_counts,
        _hash_word_affixes(top_lexicon.words, lexicon.n_spellings),
        top_lexicon.counts + 1,
    )
    return np.concatenate(
        [[totals_by_bucket.get(-1, 1)], top_lexicon.counts + 1, bucket_counts]
    ).astype(np.float64)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    settings: Settings,
    corpus_tokens: int,
) -> Iterator[pa.RecordBatch]:
    lexicon, network, weights = shared.value
    trainer = Trainer(network, weights, settings.window, settings.learning_rate)
    n_tokens = 0
    for texts in slice_by_bytes((batch["text"] for batch in batches), _SLICE_BYTES):
        words = Words.split(pc.ascii_lower(texts))
        symbols, _ = lexicon.symbols(words, lexicon.places(words))
        trainer.learn(symbols)
        n_tokens += len(symbols)
    if n_tokens:
        yield serialize_weights(trainer.weights, n_tokens / corpus_tokens)

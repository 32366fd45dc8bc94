"""Score text toxicity by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on words specific to toxic documents, the other on non-toxic documents. A
window's toxicity is its relative compression saving with the toxic dictionary. Each window is a
single word, because abuse is typically a few words among hundreds and noise would dominate their
savings in longer windows. Compression also matches substrings, so it detects unseen word variants.

For each savings threshold, a window that reaches it counts as a hit. Each document gets two scores:
one from the maximum hits in any segment, minus the maximum expected by chance in a non-toxic text
of the same length, and one from its overall hit rate. Each has its own logistic calibration, and
the higher score is used so that surrounding benign text does not dilute abuse. The calibrations are
fitted on out-of-fold features.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import to_list_array
from tierline.llm.frames import map_texts, iter_with_memory_release, with_struct_fields
from tierline.llm.shingles import shingle_sets
from tierline.llm.training import (
    SAMPLE_PARTITIONS,
    Calibration,
    calibrate,
    labelled_sample,
)
from tierline.llm.words import WHITE_SPACE, WordCache, Words, iter_slices
from tierline.operators.aggregate import summarize
from tierline.operators.latest import latest_by
from tierline.session import ScratchSpace

# The Python tokenizer and the Spark regex must split on the same characters.
SEPARATORS = WHITE_SPACE + string.punctuation
WINDOW_PATTERN = r"[^\s\p{Punct}]+"

SAVING_THRESHOLDS = (0.3, 0.4, 0.5, 0.6)
WINDOWS_PER_SEGMENT = 256

FOLDS = 4

# Bound the model size by limiting the training vocabulary and the words per dictionary.
MAX_WORD_LENGTH = 64
MAX_VOCABULARY_SIZE = 2**17
DICTIONARY_WORDS = 20_000

# Zstandard stores very short inputs uncompressed. Padding forces compression at a fixed overhead.
PADDING = bytes(32)


class Dictionaries(NamedTuple):
    """Raw contents of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. Its size is a few hundred kilobytes regardless of corpus size."""

    dictionaries: Dictionaries
    ordinary_shares: np.ndarray
    by_stretch: Calibration
    by_share: Calibration

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the higher of the segment score and the hit-rate score for each feature row."""
        return np.maximum(
            self.by_stretch.probability(
                _log_max_excess_hits(features, self.ordinary_shares)
            ),
            self.by_share.probability(_log_mean_hits(features)),
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_rows: int = 8000
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents with ``label`` 1 (toxic) or 0 (non-toxic).

    Rows with a null id, text or label are dropped. Near-duplicates are removed; otherwise every
    word of a duplicated toxic document would look toxic. With no training examples, every text
    that contains words scores 0.5.
    """
    with ScratchSpace() as scratch:
        sample = _drop_near_duplicates(labelled_sample(documents, labels, max_rows))
        sample = sample.selectExpr(
            "text", "label", f"int(pmod(xxhash64(text), {FOLDS})) AS fold"
        )
        sample = scratch.store(sample.repartition(SAMPLE_PARTITIONS))
        vocabulary, counts = _document_frequencies(sample)
        num_toxic = sample.filter("label = 1").count()

        total_counts = counts.sum(axis=1)
        fold_dicts = [
            _train_dictionaries(vocabulary, total_counts - counts[:, fold], num_toxic)
            for fold in range(FOLDS)
        ]
        out_of_fold = _out_of_fold_features(sample, fold_dicts).toArrow()

    values = pc.list_flatten(out_of_fold["evidence"]).to_numpy()
    features = values.reshape(-1, 2 * len(SAVING_THRESHOLDS) + 1)
    is_toxic = out_of_fold["label"].to_numpy() == 1
    _, total_hits, window_counts = _parts(features[~is_toxic])
    baseline_rates = total_hits.sum(axis=0) / max(window_counts.sum(), 1)
    return ToxicityModel(
        _train_dictionaries(vocabulary, total_counts, num_toxic),
        baseline_rates,
        calibrate(_log_max_excess_hits(features, baseline_rates), is_toxic),
        calibrate(_log_mean_hits(features), is_toxic),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score from 0 to 1, without a shuffle.

    Texts are never truncated, and identical texts get identical scores. Null texts and texts
    without words score 0. Other columns are preserved, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _WindowScorer(model.dictionaries)
        for texts in iter_with_memory_release(batches):
            features = np.vstack(
                [scorer.evidence(texts[chunk]) for chunk in iter_slices(texts)]
            )
            has_words = features[:, -1] > 0
            yield pa.array(np.where(has_words, model.probability(features), 0))

    return with_struct_fields(
        documents, F.struct(toxicity_udf("text").alias("toxicity"))
    )


class _WindowScorer:
    """Compress windows with both dictionaries, caching the result per distinct window in a task."""

    def __init__(self, dictionaries: Dictionaries):
        self._memo = WordCache(
            partial(_compression_savings, *map(_build_compressor, dictionaries))
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's max segment hits and total hits per threshold, then its window count."""
        windows = Words(pc.ascii_lower(texts), SEPARATORS)
        savings = self._memo.look_up(windows).to_numpy()

        hits = np.flatnonzero(savings >= SAVING_THRESHOLDS[0])
        row_indices = np.searchsorted(windows.bounds, hits, "right") - 1

        max_hits, total_hits = np.zeros((2, len(texts), len(SAVING_THRESHOLDS)))
        for column, threshold in enumerate(SAVING_THRESHOLDS):
            mask = savings[hits] >= threshold
            ends = np.minimum(
                hits[mask] + WINDOWS_PER_SEGMENT, windows.bounds[row_indices[mask] + 1]
            )
            segment_hits = np.searchsorted(hits[mask], ends) - np.arange(len(ends))
            np.maximum.at(max_hits[:, column], row_indices[mask], segment_hits)
            total_hits[:, column] = np.bincount(row_indices[mask], minlength=len(texts))
        return np.column_stack([max_hits, total_hits, windows.counts])


def _parts(features: np.ndarray) -> list[np.ndarray]:
    return np.split(features, [len(SAVING_THRESHOLDS), -1], axis=1)


def _log_mean_hits(features: np.ndarray) -> np.ndarray:
    """Return log1p of the mean hits per segment. A short text counts as one segment."""
    _, total_hits, window_counts = _parts(features)
    return np.log1p(total_hits / np.maximum(window_counts / WINDOWS_PER_SEGMENT, 1))


def _log_max_excess_hits(
    features: np.ndarray, baseline_rates: np.ndarray
) -> np.ndarray:
    """Return log1p of the maximum segment hits in excess of the maximum expected by chance.

    Some benign words resemble insults, and longer texts are more likely to contain a cluster of
    them. To correct for this, subtract the expected maximum of one Poisson count per segment.
    """
    max_hits, _, window_counts = _parts(features)
    num_segments = np.maximum(window_counts / WINDOWS_PER_SEGMENT, 1)
    means = baseline_rates * window_counts / num_segments
    count_limit = math.ceil(2 * WINDOWS_PER_SEGMENT * baseline_rates.max()) + 16

    expected_max, cdf, pmf = 0, 0, np.exp(-means)
    for count in range(1, count_limit):
        cdf = np.minimum(cdf + pmf, 1)
        expected_max += 1 - cdf**num_segments
        pmf = pmf * means / count
    return np.log1p(np.maximum(max_hits - expected_max, 0))


def _compression_savings(
    toxic: zstandard.ZstdCompressor,
    ordinary: zstandard.ZstdCompressor,
    windows: list[str],
) -> pa.Array:
    """Return each window's relative reduction in compressed size with the toxic dictionary."""
    padded = [f" {window.lower()} ".encode() + PADDING for window in windows]

    def get_compressed_sizes(compressor: zstandard.ZstdCompressor) -> np.ndarray:
        overhead = len(compressor.compress(PADDING))
        return np.fromiter(map(len, map(compressor.compress, padded)), float) - overhead

    baseline_sizes = np.maximum(get_compressed_sizes(ordinary), 1)
    return pa.array((baseline_sizes - get_compressed_sizes(toxic)) / baseline_sizes)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=21,
        hash_log=18,
        chain_log=20,
        search_log=5,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate same-label texts that share their two smallest or two largest bigram hashes."""

    def add_dedup_keys(batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(batch["text"], 2)
        row_hashes = np.split(shingles.values.view(np.int64), shingles.bounds[1:-1])
        low, high = (
            [hashes[end].sum() for hashes in row_hashes]
            for end in (slice(2), slice(-2, None))
        )
        return {
            "text": batch["text"],
            "label": batch["label"],
            "low": low,
            "high": high,
        }

    keyed = map_texts(
        sample, add_dedup_keys, "text string, label int, low long, high long"
    )
    for key in ("low", "high"):
        keyed = latest_by(keyed, [key, "label"], ["xxhash64(text)"])
    return keyed


def _document_frequencies(sample: DataFrame) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the top-ranked words and their document frequencies, indexed by word, fold and label."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WINDOW_PATTERN), 0)
    )
    occurrences = sample.select(F.explode(words).alias("word"), "fold", "label")
    count_exprs = ", ".join(
        f"count_if(2 * fold + label = {cell})" for cell in range(2 * FOLDS)
    )
    word_counts = summarize(
        occurrences,
        ["word"],
        n="count(*)",
        toxic="sum(label)",
        cells=f"array({count_exprs})",
    )
    candidates = word_counts.filter(f"n > 1 AND length(word) <= {MAX_WORD_LENGTH}")
    ranked = candidates.orderBy(F.expr("n + 8 * toxic").desc(), "word")
    table = ranked.limit(MAX_VOCABULARY_SIZE).repartition(1).toArrow().sort_by("word")
    return table["word"], pc.list_flatten(table["cells"]).to_numpy().reshape(
        -1, FOLDS, 2
    )


def _train_dictionaries(
    vocabulary: pa.ChunkedArray, counts: np.ndarray, num_toxic: int
) -> Dictionaries:
    """Build one dictionary per class, with the most frequent words last.

    Toxic documents are mostly benign text, so training on frequency alone would put the same words
    in both dictionaries. A word is therefore treated as toxic only if at least half of its
    documents are toxic and the association is statistically significant for the sample size.
    """
    ordinary_counts, toxic_counts = counts.T
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    expected = np.outer(np.maximum(ordinary_counts + toxic_counts, 1), class_priors)
    log_likelihood_ratio = np.sum(
        counts * np.log(np.maximum(counts, 1) / expected), axis=1
    )
    is_toxic = (toxic_counts >= ordinary_counts) & (
        log_likelihood_ratio >= np.log(10 * max(num_toxic, 1))
    )

    def build_content(frequencies: np.ndarray) -> bytes:
        top_indices = np.argsort(frequencies, kind="stable")[-DICTIONARY_WORDS:]
        padding = " " * 8
        return (
            padding
            + " ".join(
                vocabulary.take(top_indices[frequencies[top_indices] > 0]).to_pylist()
            )
            + padding
        ).encode()

    return Dictionaries(
        build_content(toxic_counts * is_toxic),
        build_content(ordinary_counts * ~is_toxic),
    )


def _out_of_fold_features(
    sample: DataFrame, fold_dicts: Sequence[Dictionaries]
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> dict:
        fold_batches = [
            batch.filter(pc.equal(batch["fold"], fold)) for fold in range(FOLDS)
        ]
        rows = np.vstack(
            [
                _WindowScorer(dicts).evidence(holdout["text"])
                for dicts, holdout in zip(fold_dicts, fold_batches)
            ]
        )
        features = to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        return {
            "label": pa.concat_arrays([holdout["label"] for holdout in fold_batches]),
            "evidence": features,
        }

    return map_texts(sample, extract_features, "label int, evidence array<double>")

"""Score text quality with two base rules and a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word unigrams, word bigrams and byte
trigrams. Scoring is a single pass over Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import offsets_to_row_indices, row_sums
from tierline.llm.frames import map_texts, with_struct_fields
from tierline.llm.training import (
    FEATURE_SLICE_BYTES,
    Calibration,
    SparseRows,
    calibrate,
    fit_sparse_logistic,
    labelled_sample,
)
from tierline.llm.words import WHITE_SPACE, Words, map_slices, window_hashes
from tierline.session import ScratchSpace

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.array([byte in SYMBOLS for byte in range(256)])
IS_WORD_CHAR_START = np.array(
    [byte >> 6 != 2 and chr(byte) not in WHITE_SPACE for byte in range(256)]
)

HASH_BITS = 17
WIDTH = 2**HASH_BITS

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the calibration that maps a margin to a probability of good quality."""

    weights: np.ndarray
    calibration: Calibration


def fit_quality(
    documents: DataFrame, labels: DataFrame, *, max_rows: int = 6000
) -> QualityModel:
    """Train a model on at most ``max_rows`` documents whose ``label`` is 1 (good) or 0 (bad).

    A quarter of the sample is held out for calibration. Rows with a null id, text or label are
    dropped, and texts are deduplicated. If either class is missing, all texts get the same score.
    """
    with ScratchSpace() as scratch:
        sample_df = scratch.store(labelled_sample(documents, labels, max_rows))
        is_held_out = F.pmod(F.xxhash64("text"), 4) == 0
        train_df = sample_df.where(~is_held_out)
        weights = np.zeros(WIDTH, np.float32)
        if train_df.select("label").distinct().count() == 2:
            coefficients, _ = fit_sparse_logistic(
                train_df,
                lambda texts: _extract_features(Words(texts)),
                WIDTH,
                ridge=1e-4,
                steps=40,
            )
            weights = coefficients[:, 0]

        def featurize_batch(batch: pa.RecordBatch) -> dict:
            words = Words(batch["text"])
            return {"label": batch["label"]} | _calibration_features(
                words, _compute_metrics(words), weights
            )

        schema = "label int, margin double, shortness double, repetition double"
        holdout_df = map_texts(
            sample_df.where(is_held_out), featurize_batch, schema, FEATURE_SLICE_BYTES
        )
        y_true, *features = (
            column.to_numpy() for column in holdout_df.toArrow().columns
        )
    return QualityModel(weights, calibrate(np.column_stack(features), y_true))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add metrics over the full ``text``, plus ``base_failed``, ``kept`` and ``quality_score``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in any repeated trigram). A text fails the base rules if it has too few words or too many
    repeated ones. It is kept if it passes them and scores at least ``min_score``.

    Null text is treated as empty: its metrics are 0 and it fails. A value exactly at a threshold
    passes. Rows are scored independently, including duplicates. Existing columns with the output
    names are overwritten. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        metrics = _compute_metrics(words)
        too_repetitive = (
            100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < min_words) | too_repetitive
        features = _calibration_features(words, metrics, model.weights).values()
        scores = model.calibration.probability(np.column_stack([*features]))
        passes_filter = ~base_failed & (scores >= min_score)
        results = metrics | {
            "base_failed": base_failed,
            "kept": passes_filter,
            "quality_score": scores,
        }
        return pa.record_batch(results).to_struct_array()

    @F.arrow_udf(QUALITY_SCHEMA)
    def quality_udf(texts: pa.Array) -> pa.Array:
        return map_slices(score_batch, texts, FEATURE_SLICE_BYTES)

    return with_struct_fields(documents, quality_udf("text"))


def _compute_metrics(words: Words) -> dict[str, np.ndarray]:
    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.concatenate([[0], line_ends + 1])[:-1]
    line_offsets = np.searchsorted(line_starts, words.text_bounds)
    has_word = np.searchsorted(words.starts, line_starts) < np.searchsorted(
        words.starts, line_ends
    )
    line_hashes = _scope_hashes_by_text(
        words.hash_spans(line_starts, line_ends), offsets_to_row_indices(line_offsets)
    )

    trigrams, starts = window_hashes(words.hashes(), words.bounds, 3)
    repeat_starts = starts[
        _scope_hashes_by_text(trigrams, words.owners()[starts]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[np.add.outer(repeat_starts, np.arange(3))] = True
    return {
        "n_words": words.counts,
        "word_chars": row_sums(IS_WORD_CHAR_START[words.data], words.text_bounds),
        "n_symbols": row_sums(IS_SYMBOL[words.data], words.text_bounds),
        "n_dup_lines": row_sums(line_hashes.duplicated() & has_word, line_offsets),
        "n_repeat_words": row_sums(is_repeated, words.bounds),
    }


def _scope_hashes_by_text(hashes: np.ndarray, row_indices: np.ndarray) -> pd.Index:
    """Salt hashes with their row index so that they only match within the same text."""
    return pd.Index(hashes + row_indices.view(np.uint64))


def _extract_features(words: Words) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, so vectors have unit L2 norm."""
    hashes, word_rows = words.hashes(), words.owners()
    bigrams, starts = window_hashes(hashes, words.bounds, 2)

    text_bytes = words.data.astype(np.uint32)
    trigrams = (
        text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    ) * np.uint32(0x9E3779B1)
    byte_rows = offsets_to_row_indices(words.text_bounds)
    is_same_text = byte_rows[:-2] == byte_rows[2:]
    flat_indices = [
        word_rows * WIDTH + (hashes >> 64 - HASH_BITS).view(np.int64),
        word_rows[starts] * WIDTH + (bigrams >> 64 - HASH_BITS).view(np.int64),
        (byte_rows[2:] * WIDTH + (trigrams >> 32 - HASH_BITS))[is_same_text],
    ]
    index_dtype = np.min_scalar_type(len(words.counts) * WIDTH)
    flat_indices, counts = np.unique(
        np.concatenate(flat_indices).astype(index_dtype), return_counts=True
    )

    offsets = np.searchsorted(
        flat_indices, (np.arange(len(words.bounds)) * WIDTH).astype(index_dtype)
    )
    values = np.sqrt(counts / np.repeat(row_sums(counts, offsets), np.diff(offsets)))
    return SparseRows(flat_indices.astype(np.int64) % WIDTH, values, offsets)


def _calibration_features(
    words: Words, metrics: dict, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the calibration inputs. N-grams alone cannot tell short texts from repetitive ones."""
    features = _extract_features(words)
    return {
        "margin": row_sums(
            weights[features.columns] * features.values, features.bounds, float
        ),
        "shortness": 1 / np.sqrt(1 + words.counts),
        "repetition": metrics["n_repeat_words"] / (1 + words.counts),
    }

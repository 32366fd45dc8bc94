"""Find licence notices with a trained paragraph classifier, and confirm them against templates.

The classifier is a multinomial logistic regression over the word n-grams of known notices. It is
trained on those notices, augmented with noise and surrounding corpus text, and on ordinary
paragraphs as the unknown class. The odds of a family against the unknown class are calibrated on a
holdout set. A prediction is accepted only if the paragraph contains most of one of that family's
templates.
"""

import random
import string
import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from importlib import resources

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import to_list_array, offsets_to_row_indices
from tierline.llm.frames import hash_sample, with_struct_fields
from tierline.llm.training import (
    Calibration,
    SparseRows,
    calibrate,
    fit_sparse_logistic,
)
from tierline.llm.words import WHITE_SPACE, Words, map_slices, window_hashes

SEPARATORS = WHITE_SPACE + string.punctuation
NGRAM_WIDTHS = (1, 2, 3)

# A line break after one of these bytes ends a paragraph. Any other line break is a soft wrap.
IS_PARAGRAPH_TERMINATOR = np.array([byte in b".!?\n\r" for byte in range(256)])

UNKNOWN = 0
EXAMPLES_PER_NOTICE = 40
CONTEXT_WORDS = 60
SLICE_BYTES = 2**19

NOTICE_SCHEMA = "struct<family: string, probability: double, similarity: double, start: long, end: long>"


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier (class 0 is unknown) and the bigrams of each template."""

    families: Sequence[str]
    vocabulary: pd.Index
    weights: np.ndarray
    intercepts: np.ndarray
    calibration: Calibration | None
    template_classes: np.ndarray
    template_pairs: np.ndarray

    def classify(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's most likely family and its log odds against the unknown class."""
        logits = np.tile(self.intercepts, (len(features.bounds) - 1, 1))
        has_features = np.diff(features.bounds) > 0
        starts = features.bounds[:-1][has_features]
        logits[has_features] += np.add.reduceat(self.weights[features.columns], starts)
        log_odds = logits[:, 1:] - logits[:, [UNKNOWN]]
        return log_odds.argmax(axis=1) + 1, log_odds.max(axis=1, keepdims=True)

    def similarity(self, family: int, columns: np.ndarray) -> float:
        """Return the largest fraction of any ``family`` template's bigrams found in a paragraph."""
        templates = self.template_pairs[self.template_classes == family]
        return float(np.max(templates[:, columns].sum(axis=1) / templates.sum(axis=1)))


def standard_notices() -> dict:
    """Load the built-in templates: notice ``families`` and ``unknown`` negative examples."""
    return tomllib.loads(
        (resources.files(__package__) / "licence_notices.toml").read_text("utf-8")
    )


def fit_licence_model(
    documents: DataFrame,
    notices: Mapping | None = None,
    *,
    max_rows: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train on ``notices``, in the format of :func:`standard_notices`, and corpus paragraphs.

    Samples at most ``max_rows`` lines from at most ``max_rows`` documents. The corpus may be empty.
    """
    notices = notices or standard_notices()
    families = dict(notices["families"])
    templates = [
        (label, text)
        for label, texts in enumerate(families.values(), 1)
        for text in texts
    ]
    classes, texts = map(list, zip(*templates))
    template_words = _tokenize(pa.array([*texts, *notices["unknown"]]))
    ngrams = [
        window_hashes(template_words.hashes(), template_words.bounds, width)[0]
        for width in NGRAM_WIDTHS
    ]
    vocabulary = pd.Index(np.unique(np.concatenate(ngrams)))

    def featurize(
        paragraphs: pa.Array, widths: Sequence[int] = NGRAM_WIDTHS
    ) -> SparseRows:
        words = _tokenize(paragraphs)
        return _extract_ngram_features(words, words.bounds, vocabulary, widths)

    bigrams = _to_dense(featurize(pa.array(texts), [2]), len(vocabulary))
    if not bigrams.any(axis=1).all():
        raise ValueError("a notice needs at least two words")
    lines = _sample_lines(documents, max_rows, seed)
    containment = (
        _to_dense(featurize(lines, [2]), len(vocabulary))
        @ bigrams.T
        / bigrams.sum(axis=1)
    )
    background_lines = lines.filter(containment.max(axis=1) < 0.5).to_pylist()

    hard_negatives = [(UNKNOWN, text) for text in notices["unknown"]]
    examples = pa.Table.from_pylist(
        list(
            _generate_training_examples(
                templates + hard_negatives, background_lines, random.Random(seed)
            )
        )
    )
    is_holdout = np.arange(len(examples)) % 5 == 4
    train_df = documents.sparkSession.createDataFrame(
        examples.filter(~is_holdout)
    ).coalesce(1)
    weights, intercepts = fit_sparse_logistic(
        train_df, featurize, len(vocabulary), ridge=1e-4, steps=40, family="multinomial"
    )
    model = LicenceModel(
        ["unknown", *families],
        vocabulary,
        weights,
        intercepts,
        None,
        np.array(classes),
        bigrams,
    )

    holdout = examples.filter(is_holdout)
    predictions, log_odds = model.classify(featurize(holdout["text"].combine_chunks()))
    return replace(
        model,
        calibration=calibrate(log_odds, predictions == holdout["label"].to_numpy()),
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the confirmed ``notices`` of each ``text``, and the most probable family as ``licence``.

    A notice has its ``family``, ``probability`` and template ``similarity``, and the ``start`` and
    ``end`` UTF-8 byte offsets of its paragraph's words. Probability ties go to the first notice.

    Every paragraph is classified, regardless of text length. A text without a notice, including an
    empty or null one, gets no notices and a null licence. Rows are scanned independently, without a
    shuffle. Existing columns with the output names are replaced, and empty input returns no rows.
    """

    def scan_slice(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        offsets = _find_paragraph_offsets(words)
        features = _extract_ngram_features(
            words, offsets, model.vocabulary, NGRAM_WIDTHS
        )
        classes, log_odds = model.classify(features)
        probabilities = model.calibration.probability(log_odds)

        similarities = np.full(len(classes), np.nan)
        for i in np.flatnonzero(probabilities >= min_probability):
            columns = features.columns[features.bounds[i] : features.bounds[i + 1]]
            similarities[i] = model.similarity(classes[i], columns)
        matches = np.flatnonzero(similarities >= min_similarity)

        match_offsets = np.searchsorted(offsets[matches], words.bounds)
        text_starts = words.text_bounds[offsets_to_row_indices(match_offsets)]
        fields = {
            "family": pa.array(model.families).take(classes[matches]),
            "probability": probabilities[matches],
            "similarity": similarities[matches],
            "start": words.starts[offsets[matches]] - text_starts,
            "end": words.ends[offsets[matches + 1] - 1] - text_starts,
        }
        return to_list_array(pa.record_batch(fields).to_struct_array(), match_offsets)

    @F.arrow_udf(f"array<{NOTICE_SCHEMA}>")
    def detect_notices(texts: pa.Array) -> pa.Array:
        return map_slices(scan_slice, texts, SLICE_BYTES)

    best_index = (
        "int(array_position(notices.probability, array_max(notices.probability))) - 1"
    )
    scanned = with_struct_fields(
        documents, F.struct(detect_notices("text").alias("notices"))
    )
    return scanned.withColumn("licence", F.expr(f"get(notices.family, {best_index})"))


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), SEPARATORS)


def _find_paragraph_offsets(words: Words) -> np.ndarray:
    breaks = np.flatnonzero(words.data == ord("\n"))
    breaks = breaks[IS_PARAGRAPH_TERMINATOR[words.data[breaks - 1]]]
    return np.union1d(np.searchsorted(words.starts, breaks), words.bounds)


def _extract_ngram_features(
    words: Words, offsets: np.ndarray, vocabulary: pd.Index, widths: Sequence[int]
) -> SparseRows:
    """Return binary n-gram features per paragraph, unaffected by out-of-vocabulary words."""
    hashes = words.hashes()
    paragraph_indices = offsets_to_row_indices(offsets)
    flat_indices = []
    for ngrams, starts in (window_hashes(hashes, offsets, width) for width in widths):
        columns = vocabulary.get_indexer(ngrams)
        flat_indices.append(
            paragraph_indices[starts[columns >= 0]] * len(vocabulary)
            + columns[columns >= 0]
        )
    rows, columns = np.divmod(np.unique(np.concatenate(flat_indices)), len(vocabulary))
    return SparseRows(
        columns, np.ones(len(rows)), np.searchsorted(rows, np.arange(len(offsets)))
    )


def _to_dense(features: SparseRows, num_features: int) -> np.ndarray:
    matrix = np.zeros((len(features.bounds) - 1, num_features), np.float32)
    matrix[offsets_to_row_indices(features.bounds), features.columns] = features.values
    return matrix


def _sample_lines(documents: DataFrame, max_rows: int, seed: int) -> pa.Array:
    ids = F.broadcast(hash_sample(documents.select("doc_id"), "doc_id", max_rows, seed))
    lines = documents.join(ids, "doc_id", "left_semi").select(
        F.explode(F.split("text", "\n"))
    )
    valid_lines = lines.toDF("line").where(F.length("line").between(1, 2000))
    sample = hash_sample(valid_lines, "line", max_rows, seed).repartition(1).toArrow()
    return sample["line"].combine_chunks().sort()


def _generate_training_examples(
    sentences: Sequence[tuple[int, str]],
    background_lines: Sequence[str],
    rng: random.Random,
) -> Iterator[dict]:
    """Yield augmented copies of each sentence, then background lines as the unknown class.

    Augmentation randomly adds surrounding context and drops or replaces a word.
    """

    def sample_context() -> list[str]:
        words = (
            rng.choice(background_lines).split()
            if background_lines and rng.random() < 0.5
            else []
        )
        return words[: rng.randrange(CONTEXT_WORDS)]

    for label, sentence in sentences:
        for _ in range(EXAMPLES_PER_NOTICE):
            words = sentence.split()
            if len(words) > 4 and rng.random() < 0.3:
                position = rng.randrange(len(words))
                words[position : position + 1] = sample_context()[:1]
            yield {
                "text": " ".join([*sample_context(), *words, *sample_context()]),
                "label": label,
            }
    yield from (
        {"text": line, "label": UNKNOWN}
        for line in [*background_lines, *[""] * EXAMPLES_PER_NOTICE]
    )

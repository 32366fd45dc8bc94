import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tierline.llm.arrays import groups
from tierline.llm.shingles import fold_bitmaps, intersection_size, shingle_sets
from tierline.llm.training import calibrate
from tierline.llm.words import WordCache, Words, iter_slices

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b", max_size=60), max_size=8)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = map(words_of, texts)
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [*expected]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@hypothesis_settings
@given(st.lists(TEXTS, max_size=4), st.sampled_from([0, 200, 10_000]))
def test_word_cache_returns_same_values_at_any_capacity(batches, capacity):
    cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words], pa.string()), capacity
    )
    for texts in batches:
        expected = [word[::-1] for text in texts for word in words_of(text)]
        assert (
            cache.look_up(Words(pa.array(texts, pa.string()))).to_pylist() == expected
        )


@hypothesis_settings
@given(*[st.sets(st.integers(0, 300), min_size=1, max_size=200)] * 2)
def test_bitmaps_never_underestimate_overlap(left, right):
    sets = shingle_sets(
        pa.array([" ".join(map(str, values)) for values in (left, right)]), 1
    )
    hamming_distance = np.bitwise_count(
        np.bitwise_xor(*fold_bitmaps(sets.bitmaps().to_pylist()))
    ).sum()
    assert intersection_size(*np.split(sets.values, sets.bounds[1:2])) == len(
        left & right
    )
    assert hamming_distance <= len(left ^ right)


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 50, "c", "d"])
    assert list(iter_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]


def test_groups_may_span_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [group["k"].to_pylist() for group in groups(batches, "k")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(20_000, 1))
    true_probs = 1 / (1 + np.exp(1 - 2 * scores[:, 0]))
    calibrated_probs = calibrate(
        scores, rng.random(len(true_probs)) < true_probs
    ).probability(scores)
    assert np.abs(calibrated_probs - true_probs).max() < 0.02

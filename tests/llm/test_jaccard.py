import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_component_ids,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import tuples
from tierline.llm import jaccard
from tierline.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


def shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicates(texts, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    roots = reference_component_ids(range(len(texts)), links)
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(text, num_edits, rng):
    words = words_of(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_sequential_text(start, num_shingles):
    return " ".join(map(str, range(start, start + num_shingles + 4)))


def test_matches_brute_force_on_chains_ties_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_text(0, 70)
    texts = [
        apply_random_edits(generate_text(i // 4, 10 + i // 4 * 3), i % 4, rng)
        for i in range(160)
    ]
    texts += [f"{passage} {generate_text(i, i % 30)}" for i in range(200, 260)]
    texts += [make_sequential_text(10 * step, 70) for step in range(12)]
    texts += [
        make_sequential_text(1000, 96),
        make_sequential_text(1000, 128),
        make_sequential_text(2000, 95),
        make_sequential_text(2000, 127),
    ]
    texts += [
        generate_text(7, 60_000),
        generate_text(7, 50_000),
        generate_text(7, 30_000),
        texts[9].upper(),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b d c",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "size", "root", "component_id"
    )
    assert tuples(find_near_duplicate_groups(documents_df)) == brute_force_duplicates(
        texts
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (1, Fraction(9, 10))]
)
def test_oversized_buckets_miss_no_links(large_spark, width, threshold):
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_text(i % 2, 66), rng.choice([1, 1, 2, 3]), rng)
        for i in range(240)
    ]
    documents_df = create_documents_df(large_spark, texts)
    groups_df = find_near_duplicate_groups(
        documents_df, width=width, threshold=float(threshold), block_rows=8
    )
    assert tuples(groups_df) == brute_force_duplicates(texts, width, threshold)


def test_no_links_are_missed_when_unrelated_texts_share_shingles(spark):
    rng, texts = random.Random(5), []
    for _ in range(150):
        words = rng.sample(range(20_000), rng.randrange(20, 400))
        prefix_length = -(-3 * len(words) // 4) - rng.randrange(2)
        texts += [" ".join(map(str, words)), " ".join(map(str, words[:prefix_length]))]
    rng.shuffle(texts)
    with patch.object(jaccard, "COMMON_SHINGLES", 500):
        groups_df = find_near_duplicate_groups(
            create_documents_df(spark, texts), width=1
        )
    assert tuples(groups_df) == brute_force_duplicates(texts, width=1)


def test_similar_pairs_of_distinct_shingle_sets_have_exact_jaccard_similarity(spark):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(i % 3, 40), rng.randrange(3), rng)
        for i in range(90)
    ] + EDGE_CASE_TEXTS
    sets = list(map(shingles, texts))
    expected_membership = [
        (doc_id, sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(sets)
        if shingle_set
    ]
    canonical_pairs = combinations(
        sorted({canonical_id for _, canonical_id in expected_membership}), 2
    )
    scored_pairs = [
        (j, i, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in canonical_pairs
    ]

    links, membership = map(
        tuples, find_similar_pairs(create_documents_df(spark, texts), block_rows=6)
    )
    assert membership == expected_membership
    assert links == sorted(pair for pair in scored_pairs if pair[2] >= 0.75)


def test_large_near_duplicate_group_takes_linear_work(spark):
    texts = [f"{generate_text(1, 100)} {i % 3000}" for i in range(4000)]
    original_screened = jaccard._screened
    row_counts = []

    def record_row_counts(tiles_df, threshold):
        row_counts.append(tiles_df.count())
        return original_screened(tiles_df, threshold)

    with patch.object(jaccard, "_screened", record_row_counts):
        groups_df = find_near_duplicate_groups(
            create_documents_df(spark, texts), block_rows=32
        )
    assert tuples(groups_df, "component_id") == [(0,)] * 4000
    assert sum(row_counts) <= 4 * 3000


def test_handles_null_and_duplicate_ids(spark):
    texts = ["a", "a", "a", "b", "b", "c", "c", None, None]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 5, 5, 7, 8, 8, 9, None]), "times"
    )
    groups_df = find_near_duplicate_groups(documents_df)
    assert tuples(groups_df, "doc_id", "component_id") == [
        *[(None, None)] * 2,
        *[(1, 1), (5, 1), (5, 1), (7, 1), (8, 8), (8, 8), (9, 9)],
    ]
    deduplicated_df = drop_near_duplicates(documents_df, groups_df)
    assert deduplicated_df.columns == documents_df.columns
    assert tuples(deduplicated_df, "doc_id") == [(None,), (None,), (1,), (8,), (9,)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()

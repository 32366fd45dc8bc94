"""Tests for quality scoring. All low-quality text in this module is synthetic."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, rows_of, tuples
from tierline.llm import queries
from tierline.llm.quality import fit_quality, score_quality

LABELS_SCHEMA = "doc_id long, label int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )


def test_metrics_match_reference_including_boundary_cases(spark, untaught):
    def make_numeric_text(*counts):
        return " ".join(str(number) for count in counts for number in range(count))

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_numeric_text(49),
        make_numeric_text(50),
        make_numeric_text(75, 25),
        make_numeric_text(74, 25),
    ]
    texts += [
        "a a a",
        "a a a a",
        "<b>#1 & 5%</b> | $*",
        generate_text(1, 100_000),
        generate_text(2, 60) * 3,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "N_words", "kept"
    )
    scored_rows = tuples(
        score_quality(documents_df, untaught), "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert [row[1:-1] for row in scored_rows] == list(map(plain_measures, texts))
    assert all(kept != base_failed for *_, base_failed, kept in scored_rows)
    assert score_quality(create_documents_df(spark, []), untaught).isEmpty()


def test_model_trained_on_single_class_adds_no_rejections(spark):
    texts = [generate_text(seed, 60) for seed in range(20)]
    documents_df = create_documents_df(spark, [*texts, None], [*range(20), None])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in range(19)] + [(19, None), (None, 0)],
    )
    scored_df = score_quality(
        documents_df,
        fit_quality(with_conflicting_columns(documents_df, "label"), labels_df),
    )
    assert tuples(scored_df.filter("NOT kept"), "doc_id") == [(None,)]


def test_scores_are_accurate_on_held_out_sample_documents(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    documents_df = queries.read_table(spark, sample_dir, "documents")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    train_labels_df = labels_df.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = score_quality(
        documents_df.filter("doc_id % 2 = 1"),
        fit_quality(documents_df, train_labels_df),
    )

    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(data_dir, "labels", "sf0.1")
    }
    rows = [
        row for row in rows_of(scored_df.drop("text")) if row["doc_id"] in true_labels
    ]
    errors = [row["quality_score"] - true_labels[row["doc_id"]] for row in rows]
    assert sum(abs(error) > 0.5 for error in errors) < 0.02 * len(rows)
    assert abs(sum(errors)) < 0.02 * len(rows)
    assert all(
        row["kept"] == (row["quality_score"] >= 0.5 > row["base_failed"])
        for row in rows
    )

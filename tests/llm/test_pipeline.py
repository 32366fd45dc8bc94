"""End-to-end tests for the corpus pipeline. All PII in this module is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, rows_of, tuples
from tierline.llm import queries
from tierline.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMAIL = "ana.oru@mail.example.com"


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input (sample corpus plus edge-case rows and conflicting columns) and each stage's output."""
    sample_dir = str(data_dir / "sf0.01")
    edge_case_rows = [
        (5000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        (None, EMAIL, "en", "src0", 0),
        (6000, generate_text(1, 40_000), "en", "src0", 0),
    ]
    edge_case_rows += [(7000, generate_text(2, 80), "en", "src0", 0)] * 2
    documents_df = queries.read_table(spark, sample_dir, "documents").union(
        create_df(spark, SCHEMA, edge_case_rows)
    )
    documents_df = with_conflicting_columns(
        documents_df, "toxicity", "size", "copies", "pii_kinds", "offset"
    )
    results = {"input": materialize(documents_df)}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], sample_dir))
    return results


def ids(df):
    return Counter(doc_id for (doc_id,) in tuples(df, "doc_id"))


def test_all_stages_except_last_preserve_input_columns(stages):
    for df in [*stages.values()][:-1]:
        assert df.dtypes == stages["input"].dtypes
        assert set(tuples(df, "toxicity", "size", "copies", "pii_kinds")) == {
            ("own",) * 4
        }


def test_toxicity_filter_drops_toxic_documents_and_keeps_clean_ones(stages, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(data_dir, "labels")
    }
    dropped_ids = ids(stages["input"]) - ids(stages["toxicity"])
    dropped_by_label = Counter(labels.get(doc_id) for doc_id in dropped_ids)
    assert dropped_by_label[1] > 0.6 * sum(labels.values()) and dropped_by_label[0] <= 1
    assert max(dropped_ids) < 5000


def test_deduplication_keeps_one_document_per_group(stages):
    before = Counter(tuples(stages["toxicity"], "text"))
    after = Counter(tuples(stages["near_duplicates"], "text"))
    assert max(before.values()) > 1 and max(after.values()) == 1
    assert 0.8 * len(before) < len(after) < len(before)
    assert {None, 5000, 5001, 5002, 5003, 7000} <= ids(stages["near_duplicates"]).keys()


def test_pii_is_masked_without_dropping_rows(stages):
    assert ids(stages["pii"]) == ids(stages["near_duplicates"])
    ((masked,),) = tuples(stages["pii"].filter("doc_id IS NULL"), "text")
    assert masked != EMAIL and len(masked) == len(EMAIL)


def test_mixing_upsamples_corpus_and_every_row_is_packed(stages):
    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in rows_of(stages[name].select("text")))
        for name in ("pii", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.06)
    assert set(ids(stages["mixing"]).values()) == {1, 2}
    assert ids(stages["packing"].filter("piece = 0")) == ids(stages["mixing"])


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, str(data_dir / "sf0.001"), name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

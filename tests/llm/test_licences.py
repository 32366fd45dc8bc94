import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows_of, tuples
from tierline.llm import queries
from tierline.llm.licences import fit_licence_model, scan_licences, standard_notices

# Phrasings that do not appear in the notice templates.
NOTICE_VARIANTS = {
    "This library is LICENSED under the Apache License,\nVersion 2.0 (the License)": "Apache",
    "Our code is distributed under the MIT license": "MIT",
    "You may modify it under the terms of the GNU General Public License as published": "GPL",
    "You may modify it under the terms of the GNU Lesser General Public License": "LGPL",
    "Photos are available under CC BY-SA 4.0": "CC-BY-SA",
    "Photos are available under CC BY 4.0": "CC-BY",
    "Copyright 2020 Made-up Ltd, all rights reserved": "Proprietary",
    "He lost his license and was released under supervision": None,
    "The Apache helicopter was shown to the general public": None,
    "Reserved seats for all, and human rights": None,
    "Wir gehen mit dem Hund": None,
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{generate_text(seed, 30)}\nAll rights reserved." for seed in range(100)]
    return fit_licence_model(
        with_conflicting_columns(
            create_documents_df(spark, texts + EDGE_CASE_TEXTS), "line", "label"
        )
    )


def detect_licences(spark, model, texts):
    scanned_df = scan_licences(create_documents_df(spark, list(texts)), model)
    return [licence for _, licence in tuples(scanned_df, "doc_id", "licence")]


def test_detects_every_template_embedded_in_unseen_text(spark, model):
    families = standard_notices()["families"]
    prefix = generate_text(500, 8)
    suffix = generate_text(501, 8)
    expected = {
        f"{prefix} {text} {suffix}": name
        for name in families
        for text in families[name]
    }
    assert dict(zip(expected, detect_licences(spark, model, expected))) == expected


def test_detects_notice_variants_and_ignores_incidental_mentions(spark, model):
    assert (
        dict(zip(NOTICE_VARIANTS, detect_licences(spark, model, NOTICE_VARIANTS)))
        == NOTICE_VARIANTS
    )


def test_locates_all_notices_in_long_text(spark, model):
    notices = ["Released under the MIT License", "All rights reserved"]
    text = f"{generate_text(1, 24)}\n{notices[0]}.\n{generate_text(2, 120_000)}\n{notices[1]}"
    (row,) = rows_of(scan_licences(create_documents_df(spark, [text]), model))
    spans = [
        text.encode()[notice["start"] : notice["end"]].decode()
        for notice in row["notices"]
    ]
    assert spans == notices


def test_edge_case_rows_have_no_notices(spark, model):
    documents_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    )
    scanned_df = scan_licences(
        with_conflicting_columns(documents_df, "notices", "licence"), model
    )
    assert tuples(scanned_df, "licence", "size(notices)") == [(None, 0)] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_empty_corpus_still_trains_a_model(spark):
    baseline_model = fit_licence_model(create_documents_df(spark, []))
    assert detect_licences(
        spark, baseline_model, ["All rights reserved.", "A word."]
    ) == ["Proprietary", None]
    assert detect_licences(spark, baseline_model, []) == []


def test_sample_corpus_licences_match_keyword_search(spark, data_dir):
    family_by_keyword = {
        "Apache License": "Apache",
        "MIT License": "MIT",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "rights reserved": "Proprietary",
    }
    actual_rows = rows_of(queries.document_licences(spark, str(data_dir / "sf0.1")))
    assert {
        row["doc_id"]: {notice["family"] for notice in row["notices"]}
        for row in actual_rows
    } == {
        row["doc_id"]: {
            family
            for keyword, family in family_by_keyword.items()
            if keyword in row["text"]
        }
        for row in read_sample_table(data_dir, "documents", "sf0.1")
    }

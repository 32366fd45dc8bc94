import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of, tuples
from tierline.llm import queries
from tierline.llm.genetic import Island
from tierline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces

PIECES_SCHEMA = "doc_id long, piece int, length long"


def vocabulary(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(documents, capacity, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def best_fit_decreasing(lengths, capacity):
    free_space_per_bin = []
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (space for space in free_space_per_bin if space >= length), default=capacity
        )
        if free_space < capacity:
            free_space_per_bin.remove(free_space)
        free_space_per_bin.append(free_space - length)
    return len(free_space_per_bin)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\u00a0\u0301\u0338\u030c'sAJ7éÀßµ.,Σ<=😀",
        "<|endoftext|>",
        "'re",
        "word",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "a " * 15, "a " * 16]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "piece", "length", "ids"
    )
    pieces_df = tokenize_and_split(documents_df, vocabulary(name), capacity=16)
    assert tuples(pieces_df) == list(
        reference_pieces(enumerate(texts), 16, vocabulary(name))
    )


def test_sample_corpus_is_packed_close_to_lower_bound(spark, data_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    pieces = reference_pieces(documents, 2048, vocabulary())
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    rows = rows_of(queries.packed_sequences(spark, str(data_dir / "sf0.01")))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    lengths = [row["length"] for row in rows]
    assert validate_and_count_sequences(rows, 2048) <= best_fit_decreasing(
        lengths, 2048
    )
    assert validate_and_count_sequences(rows, 2048) <= 1.01 * sum(lengths) / 2048


def test_genetic_algorithm_outperforms_initial_population_and_best_fit():
    lengths = np.sort(np.random.default_rng(1).integers(200, 500, 120))[::-1]
    initial_population = Island(lengths, 1000, [1]).evolve([], 4)
    fittest = Island(lengths, 1000, [2]).evolve(initial_population, 400)[0]
    assert (
        0
        < np.bincount(fittest, lengths).min()
        <= np.bincount(fittest, lengths).max()
        <= 1000
    )
    island = Island(lengths, 1000, [0])
    assert island.fitness(fittest) > island.fitness(initial_population[0])
    assert fittest.max() + 1 < best_fit_decreasing(lengths, 1000)


def test_ties_and_duplicate_rows_are_all_packed_deterministically(large_spark):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.randint(1, 20)) for doc_id in range(400)] + [
        (None, 0, 7)
    ] * 200
    pieces_df = with_conflicting_columns(
        create_df(large_spark, PIECES_SCHEMA, rows), "offset", "rank", "row", "pool"
    )
    packed_df, repacked_df = (
        pack_pieces(df, capacity=20, pool_rows=128)
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert Counter(tuples(packed_df, "doc_id", "piece", "length")) == Counter(rows)
    single_pool_sequences = best_fit_decreasing([row[2] for row in rows], 20)
    num_pools = 5
    assert (
        validate_and_count_sequences(rows_of(packed_df), 20)
        <= single_pool_sequences + num_pools
    )
    assert tuples(packed_df) == tuples(repacked_df)


def test_sequences_concatenate_pieces_in_offset_order(spark):
    documents_df = create_documents_df(spark, [generate_text(i, i) for i in range(12)])
    packed_df = pack_pieces(
        tokenize_and_split(documents_df, vocabulary(), capacity=16), capacity=16
    )
    sequences = dict(tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    for row in rows_of(packed_df):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(
        tokenize_and_split(create_documents_df(spark, []), vocabulary())
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark, PIECES_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 1)]
            )
        )

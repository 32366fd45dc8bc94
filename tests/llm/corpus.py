"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from tests.support import create_df

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "vä", "zé"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one\n",
    "a\x00 a b\x00\x00",
    "no\u00a0break\u2003here\x1c\x85",
    "😀 Ünï 東京 ΟΔΟΣ İ \u0301x",
    "x" * 5000,
    "\n\nsame line\nsame line\n \n \nsame line\r\n",
]


def generate_text(seed, num_words):
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame, defaulting to sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(zip(ids or range(len(texts)), texts))
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output or intermediate columns."""
    names = dict.fromkeys(
        [*names, "a.b", "tile", "document", "part", "key", "_salt", "_rank"]
    )
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def read_sample_table(data_dir, name, scale="sf0.01"):
    return pq.read_table(data_dir / scale / f"{name}.parquet").to_pylist()


def reference_component_ids(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(ids):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return roots

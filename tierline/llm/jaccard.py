"""An exact Jaccard self-join over word shingles, in size-banded tiles with bitmap signatures.

1. Compute a size and a bitmap signature for each set. Identical sets are linked immediately and
   deduplicated to one representative.
2. Assign sets to *cells* (blocking buckets), so that any two similar sets share a cell. A cell is
   keyed by a size band and an *anchor* document. This is prefix filtering: under a global shingle
   order, rarest first, similar sets share a known number of prefix shingles (Wang et al. 2012).
   Each prefix shingle maps to one anchor, and anchors backed by only a few of them can be pruned.
3. Split cells into *tiles* of bounded size. Within a tile, bit counts give an upper bound on the
   overlap of each pair (Sandes et al. 2020). Only sets in a candidate pair are loaded, as sorted
   arrays, and intersected exactly.
4. A cell too large for one tile is first partitioned randomly, which connects its near-duplicates.
   Then all pairs of its blocks are compared, unless both are already in the same component. A huge
   group of near-duplicates thus takes linear time, and no link between groups is missed.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import quoted
from tierline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tierline.llm.frames import map_texts, map_tiles
from tierline.llm.shingles import fold_bitmaps, intersection_size, shingle_sets
from tierline.operators.aggregate import summarize
from tierline.operators.components import component_roots
from tierline.operators.latest import latest_by
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace, materialize

# Number of most frequent shingles to broadcast and order last. Any order gives the same result;
# omitting a common shingle only produces a larger cell.
COMMON_SHINGLES = 2**18

# A set's prefix is extended by one shingle per this many shingles. Phrases that documents share by
# chance are shorter than the extension, so they do not assign the documents to a cell.
SHINGLES_PER_SPARE = 16

# Approximate maximum number of sets and shingles per block. A tile has one or two blocks.
BLOCK_ROWS = 256
BLOCK_SHINGLES = 2**21

MEMBER_COLUMNS = ("doc_id", "fingerprint", "size", "bitmap")
SKETCH_SCHEMA = (
    "doc_id long, fingerprint long, size long, bitmap binary, "
    "repeats array<struct<shingle: long, times: long>>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id).

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity greater
    than or equal to ``threshold``. Texts are never truncated. A null text or one without words has
    no shingles and no links. A row with a null id has no links and a null component. Rows with the
    same id are treated as one document with the union of their links. Other columns are ignored,
    and empty input returns no rows.
    """
    texts, least = _validate_inputs(documents, width, threshold)
    with ScratchSpace() as scratch:
        sizes, duplicate_links, cells = _prepare_similarity_join(
            texts, width, least, block_rows, scratch
        )
        oversized_cells = cells.where("members > capacity")
        candidates = scratch.store(_screened(_build_initial_tiles(cells), least))
        candidate_ids = candidates.select("doc_id").union(
            oversized_cells.select("doc_id")
        )
        sets = scratch.store(
            _build_sorted_shingle_sets(texts, scratch.store(candidate_ids), width)
        )

        links = _verify_candidate_pairs(candidates, sets, least).drop("similarity")
        if not oversized_cells.isEmpty():
            initial_roots = component_roots(links)
            tiles = _screened(
                _build_remaining_tiles(oversized_cells, initial_roots, scratch), least
            )
            links = initial_roots.union(
                _verify_candidate_pairs(tiles, sets, least).drop("similarity")
            )

        roots = component_roots(links.union(duplicate_links)).selectExpr(
            "node AS doc_id", "root"
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
        ]
        return materialize(lookup_join(sizes, roots, "doc_id").selectExpr(*columns))


def find_similar_pairs(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and each document's representative.

    A link has a ``doc_id``, a smaller ``partner`` id and their exact ``similarity``. The second
    DataFrame maps each ``doc_id`` to its ``representative``, the minimum id with the same set; only
    representatives appear in links. Rows without words or an id are excluded from both. The number
    of links is quadratic in group size, so prefer :func:`find_near_duplicate_groups` for
    deduplication.
    """
    texts, least = _validate_inputs(documents, width, threshold)
    with ScratchSpace() as scratch:
        _, duplicate_links, cells = _prepare_similarity_join(
            texts, width, least, block_rows, scratch
        )
        tiles = _build_remaining_tiles(
            cells, duplicate_links.toDF("node", "root").limit(0), scratch
        )
        candidates = scratch.store(_screened(tiles, least))
        sets = _build_sorted_shingle_sets(texts, candidates.select("doc_id"), width)
        links = _verify_candidate_pairs(
            candidates, sets, least, every_link=True
        ).distinct()
        return materialize(links), materialize(
            duplicate_links.toDF("doc_id", "representative")
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with the minimum id, per group from :func:`find_near_duplicate_groups`.

    All rows with a null id are retained.
    """
    rows = documents.select(
        "doc_id", F.struct(*map(quoted, documents.columns)).alias("document")
    )
    duplicate_ids = materialize(groups.where("doc_id != component_id").select("doc_id"))
    deduplicated = lookup_join(rows, duplicate_ids, "doc_id", "anti")
    root_counts = summarize(
        groups.where("doc_id = component_id"), ["doc_id"], times="count(*)"
    )
    if not root_counts.where("times > 1").isEmpty():
        unique_rows = latest_by(
            deduplicated.where("doc_id IS NOT NULL"),
            ["doc_id"],
            ["xxhash64(document.text)"],
        )
        deduplicated = unique_rows.union(rows.where("doc_id IS NULL"))
    return deduplicated.select("document.*")


def _validate_inputs(
    documents: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, Fraction]:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1], and the width positive")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts, Fraction(threshold).limit_denominator(10**6)


def _prepare_similarity_join(
    texts: DataFrame,
    width: int,
    least: Fraction,
    block_rows: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set size, its link to the minimum id with the same set, and the cells."""
    sketches = scratch.store(
        map_texts(texts, partial(_sketch_batch, width), SKETCH_SCHEMA)
    )
    dedup_key = "struct(fingerprint, xxhash64(bitmap) AS bits) AS identity"
    linkable = sketches.where("size > 0 AND doc_id IS NOT NULL").selectExpr(
        *MEMBER_COLUMNS, dedup_key
    )
    distinct = scratch.store(latest_by(linkable, ["identity"], ["~doc_id"]))
    representatives = distinct.selectExpr("identity", "doc_id AS partner")
    duplicate_links = lookup_join(linkable, representatives, "identity").select(
        "doc_id", "partner"
    )

    anchors = _assign_anchors(
        texts.where("doc_id IS NOT NULL"), _find_common_shingles(sketches), width, least
    )
    anchored = scratch.store(_prune_anchors(distinct.join(anchors, "doc_id"), least))
    cells = scratch.store(_assign_cells(anchored, least, block_rows, scratch))
    return sketches.select("doc_id", "size"), duplicate_links, cells


def _sketch_batch(width: int, batch: pa.RecordBatch) -> dict:
    """Sketch each set. Counts of shingles repeated in the batch go on their first document."""
    sets = shingle_sets(batch["text"], width)
    ordered = np.sort(sets.values)
    repeated, repeat_counts = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    repeat_indices = pd.Index(repeated).get_indexer(sets.values)
    positions = np.flatnonzero(repeat_indices >= 0)
    first_positions = positions[~pd.Index(repeat_indices[positions]).duplicated()]
    counts = {
        "shingle": sets.values[first_positions].view(np.int64),
        "times": repeat_counts[repeat_indices[first_positions]] + 1,
    }
    repeats = pa.record_batch(counts).to_struct_array()
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": sets.fingerprints(),
        "size": sets.sizes,
        "bitmap": sets.bitmaps(),
        "repeats": to_list_array(
            repeats, np.searchsorted(first_positions, sets.bounds)
        ),
    }


def _find_common_shingles(sketches: DataFrame) -> pd.Series:
    """Return the anchors of the most frequent shingles, indexed by shingle, most frequent last."""
    repeats = sketches.selectExpr("coalesce(doc_id, 0) AS doc_id", "inline(repeats)")
    counts = summarize(repeats, ["shingle"], times="sum(times)", anchor="min(doc_id)")
    top = (
        counts.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).repartition(1)
    )
    table = top.toArrow().sort_by([("times", "ascending"), ("shingle", "ascending")])
    return pd.Series(table["anchor"].to_numpy(), table["shingle"].to_numpy())


def _extract_prefix_shingles(
    common: pd.Series, width: int, least: Fraction, batch: pa.RecordBatch
) -> dict:
    """Extract a prefix of each set, long enough that any similar set must overlap it.

    A row's ``key`` is either a rare shingle or the anchor of common shingles, in which case the
    ``common`` column holds their count.
    """
    sets = shingle_sets(batch["text"], width)
    ids = batch["doc_id"].to_numpy()
    shingles = sets.values.view(np.int64)
    max_missing = (
        sets.sizes * (least.denominator - least.numerator) // least.denominator
    )
    prefix_lengths = np.minimum(
        max_missing + 1 + sets.sizes // SHINGLES_PER_SPARE, sets.sizes
    )
    ranks = common.index.get_indexer(shingles)

    rare_counts = row_sums(ranks < 0, sets.bounds)
    rare_lengths = np.minimum(prefix_lengths, rare_counts)
    rare_prefix = shingles[ranks < 0][
        concat_ranges(lengths_to_offsets(rare_counts)[:-1], rare_lengths)
    ]

    ranked = np.sort((offsets_to_row_indices(sets.bounds) << 32 | ranks)[ranks >= 0])
    common_prefix = ranked[
        concat_ranges(
            lengths_to_offsets(sets.sizes - rare_counts)[:-1],
            prefix_lengths - rare_lengths,
        )
    ]
    anchored = {
        "doc_id": ids[common_prefix >> 32],
        "key": common.to_numpy()[common_prefix & 0xFFFFFFFF],
    }
    anchor_counts = (
        pd.DataFrame(anchored).value_counts(sort=False).reset_index(name="times")
    )
    return {
        "doc_id": np.concatenate([np.repeat(ids, rare_lengths), anchor_counts.doc_id]),
        "key": np.concatenate([rare_prefix, anchor_counts.key]),
        "common": np.concatenate(
            [np.zeros(len(rare_prefix), np.int64), anchor_counts.times]
        ),
    }


def _assign_anchors(
    texts: DataFrame, common: pd.Series, width: int, least: Fraction
) -> DataFrame:
    """Return the ``anchors`` of each ``doc_id``, with the number of shared shingles per anchor.

    A rare shingle's anchor is the minimum id whose prefix contains it. Common shingles already
    carry their anchor, so their rows need not be co-located and are salted by document.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common)
    prefixes = map_texts(
        texts,
        lambda batch: _extract_prefix_shingles(
            common_broadcast.value, width, least, batch
        ),
        "doc_id long, key long, common long",
    )
    window = "OVER (PARTITION BY IF(common > 0, xxhash64(key, doc_id), key))"
    windowed = prefixes.selectExpr(
        "*", f"min(doc_id) {window} AS least", f"count(*) {window} AS n"
    )
    group_keys = ["doc_id", "IF(common > 0, key, least) AS anchor"]
    anchor_counts = summarize(
        windowed.where("common > 0 OR n > 1"),
        group_keys,
        times="sum(greatest(common, 1))",
    )
    return summarize(
        anchor_counts,
        ["doc_id"],
        anchors="array_sort(collect_list(struct(times, anchor)))",
    )


def _prune_anchors(anchored: DataFrame, least: Fraction) -> DataFrame:
    """Drop sets that share too few prefix shingles, and the lowest-count anchors of the rest.

    A similar pair still shares a cell if each set drops less than half of the required overlap.
    """
    slack = f"(({_min_partner_size(least)}) DIV {SHINGLES_PER_SPARE})"
    num_pruned = f"""aggregate(anchors.times, struct(0L AS total, 0 AS n),
        (so_far, times) -> struct(so_far.total + times AS total,
            so_far.n + int(2 * (so_far.total + times) <= {slack}) AS n)).n"""
    candidates = anchored.where(
        f"aggregate(anchors.times, 0L, (a, b) -> a + b) > {slack}"
    )
    retained_anchors = (
        f"slice(anchors.anchor, {num_pruned} + 1, size(anchors)) AS anchors"
    )
    return candidates.selectExpr(*MEMBER_COLUMNS, retained_anchors)


def _min_partner_size(least: Fraction) -> str:
    return f"(size * {least.numerator} - 1) DIV {least.denominator} + 1"


def _assign_cells(
    anchored: DataFrame, least: Fraction, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each set to its own size band and replicate it to lower bands that may hold matches."""
    band_template = "length(bin({})) - 1"
    min_band = band_template.format(_min_partner_size(least))
    own_band = band_template.format("size")
    bands = f"explode(sequence({min_band}, {own_band})) AS band"
    assignments = anchored.selectExpr("*", bands).selectExpr(
        "*", "explode(anchors) AS anchor"
    )
    assignments = assignments.selectExpr(
        *MEMBER_COLUMNS,
        "xxhash64(anchor, band) AS cell",
        f"band = {own_band} AS is_home",
        f"greatest(2, least({block_rows}, shiftright({BLOCK_SHINGLES}L, band + 1))) AS capacity",
    )
    counts = summarize(
        assignments, ["cell"], members="count(*)", is_used="bool_or(is_home)"
    )
    active_cells = scratch.store(
        counts.where("is_used AND members > 1").drop("is_used")
    )
    return lookup_join(assignments.drop("is_home"), active_cells, "cell", "inner")


def _build_initial_tiles(cells: DataFrame) -> DataFrame:
    """Map each cell to one tile, or hash-partition it twice into overlapping tiles if oversized."""
    replicated = cells.selectExpr(
        "*", "explode(sequence(0, int(members > capacity))) AS deal"
    )
    block = "pmod(xxhash64(doc_id, cell, deal), ceil(members / capacity))"
    tile = f"xxhash64(cell, deal, {block}) AS tile"
    return replicated.selectExpr(
        tile, *MEMBER_COLUMNS, "doc_id AS side", "doc_id AS component"
    )


def _build_remaining_tiles(
    cells: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles covering all pairs of sets in a cell that are not yet in the same component.

    A large component gets its own block group (``party``), whose blocks need not be compared with
    each other. All other sets in the cell share the group with a null component.
    """
    with_roots = lookup_join(
        cells, roots.selectExpr("node AS doc_id", "root"), "doc_id"
    )
    component_key = (
        "named_struct('cell', cell, 'component', coalesce(root, doc_id)) AS place"
    )
    assignments = scratch.store(
        with_roots.selectExpr(*MEMBER_COLUMNS, "capacity", component_key)
    )

    counts = summarize(assignments, ["place", "capacity"], n="count(*)")
    large_component = "IF(2 * n >= capacity, place.component, NULL) AS component"
    counts = counts.selectExpr("*", f"struct(place.cell, {large_component}) AS party")
    block_groups = summarize(
        counts, ["party"], blocks="ceil(sum(n) / min(capacity))"
    ).selectExpr(
        "*",
        "sum(blocks) OVER (PARTITION BY party.cell ORDER BY party.component) - blocks AS first",
        "sum(blocks) OVER (PARTITION BY party.cell) AS total",
    )
    layout = scratch.store(
        lookup_join(counts.select("place", "party"), block_groups, "party", "inner")
    )

    needs_comparison = "party.component IS NULL OR no < first OR no >= first + blocks"
    block_pairs = lookup_join(assignments, layout, "place", "inner").selectExpr(
        *MEMBER_COLUMNS,
        "place.*",
        "first + pmod(xxhash64(doc_id), blocks) AS block",
        f"explode(filter(sequence(0, total - 1), no -> {needs_comparison})) AS other",
    )
    tile = "xxhash64(cell, least(block, other), greatest(block, other)) AS tile"
    side = "IF(block = other, doc_id, block) AS side"
    return block_pairs.selectExpr(tile, *MEMBER_COLUMNS, side, "component")


def _build_sorted_shingle_sets(
    texts: DataFrame, ids: DataFrame, width: int
) -> DataFrame:
    def serialize_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        arrays = to_binary_array(*sets)
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": sets.fingerprints(),
            "shingles": arrays,
        }

    selected = lookup_join(texts, ids, "doc_id", "semi")
    return map_texts(
        selected, serialize_shingles, "doc_id long, fingerprint long, shingles binary"
    )


def _screened(tiles: DataFrame, least: Fraction) -> DataFrame:
    """Keep only rows that pass the bitmap filter with at least one other row in their tile."""

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        candidate_mask = _candidate_pair_mask(tile, least)
        return tile.filter(candidate_mask.any(axis=0) | candidate_mask.any(axis=1))

    nullable_schema = tiles.schema.toNullable()
    return map_tiles(tiles, "doc_id", filter_tile, nullable_schema)


def _verify_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, least: Fraction, every_link: bool = False
) -> DataFrame:
    """Return each tile's links, verified by exact similarity; by default only a spanning forest."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        arrays = [
            np.frombuffer(blob.as_buffer(), np.uint64) for blob in tile["shingles"]
        ]
        links, similarities = [], []
        for i, candidate_mask in enumerate(_candidate_pair_mask(tile, least)):
            for j in np.flatnonzero(candidate_mask & (components != components[i])):
                if components[j] == components[i]:
                    continue
                overlap = intersection_size(arrays[i], arrays[j])
                total = len(arrays[i]) + len(arrays[j])
                if _is_similar(overlap, total, least):
                    links.append((j, i))
                    similarities.append(overlap / (total - overlap))
                    if not every_link:
                        components[components == components[j]] = components[i]
        larger_ids, smaller_ids = ids[np.array(links, np.int64).reshape(-1, 2).T]
        return pa.record_batch(
            {"doc_id": larger_ids, "partner": smaller_ids, "similarity": similarities}
        )

    join_keys = ["doc_id", "fingerprint"]
    with_shingles = tiles.join(sets.dropDuplicates(join_keys), join_keys)
    return map_tiles(
        with_shingles,
        "doc_id",
        verify_tile,
        "doc_id long, partner long, similarity double",
    )


def _candidate_pair_mask(tile: pa.RecordBatch, least: Fraction) -> np.ndarray:
    """Return an upper-triangular mask of the row pairs that pass the size and bitmap filters.

    Pairs with the same ``side`` are compared in another tile, and pairs in the same ``component``
    are already connected, so both are excluded.
    """
    sizes, sides, components = (
        tile[name].to_numpy() for name in ("size", "side", "component")
    )
    bitmaps = fold_bitmaps(tile["bitmap"].to_pylist())
    totals = np.add.outer(sizes, sizes)
    min_sizes = np.minimum.outer(sizes, sizes)
    needs_comparison = np.not_equal.outer(sides, sides) & np.not_equal.outer(
        components, components
    )
    eligible_pairs = np.triu(
        needs_comparison & _is_similar(min_sizes, totals, least), 1
    )

    hamming_distances = totals.copy()
    for row in np.flatnonzero(eligible_pairs.any(axis=1)):
        mask = eligible_pairs[row]
        hamming_distances[row, mask] = np.bitwise_count(
            bitmaps[mask] ^ bitmaps[row]
        ).sum(axis=1)
    return _is_similar((totals - hamming_distances) // 2, totals, least)


def _is_similar(
    overlap: np.ndarray | int, total: np.ndarray | int, least: Fraction
) -> np.ndarray:
    return least.denominator * overlap >= least.numerator * (total - overlap)

"""Mix sources to target weights by Pareto order sampling (Rosén 1997).

A source whose target exceeds its size is first repeated in full as many times as fit. The remainder
is a fixed-size sample, measured in words: documents are ranked by random odds divided by their
inclusion odds, and selected in that order until the target is met. Only built-in functions are
used, and the full documents are joined only to a table with one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.parsing import is_finite
from tierline.functions.sql import quoted, with_columns
from tierline.llm.quantiles import MAX_KEY, weighted_quantile_cutoffs
from tierline.llm.words import WORD
from tierline.operators.aggregate import summarize
from tierline.operators.running import with_global_rank
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace, materialize

ADDED_COLUMNS = ("size", "source_size", "target", "copies")

# Wrap the source in a struct to make the join key null-safe.
SOURCE_KEY_EXPR = "named_struct('name', string(source)) AS part"

# Probabilities are clamped this far from 0 and 1, so that all odds are finite.
MARGIN = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    sources, _ = with_global_rank(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "no"
    )
    cycle_index = ((F.col("no") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the number of ``copies``.

    A budget of ``total`` times the corpus size is allocated to sources by ``weights`` (``source``,
    ``weight``). Targets are capped at ``max_copies`` times the source size, and the excess is
    redistributed. Each source's output is within half a document of its target. ``size`` defaults
    to the word count. Within a source, the probability of an extra copy is proportional to
    ``priority``, which defaults to the logarithm of the size to favour full articles over stubs.

    A null source is treated as a separate source. Sources without a positive weight get no copies,
    and rows without a positive priority rank last. A null text has size 0. Random draws depend only
    on ``seed``, ``doc_id`` (which may be null) and size, so results are deterministic and duplicate
    rows are treated alike. Existing columns with the output names are replaced, and empty input
    returns no rows.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    passthrough_columns = documents.drop(*ADDED_COLUMNS).columns
    with_sizes = documents.select(
        F.struct(*map(quoted, passthrough_columns)).alias("document"),
        F.expr(SOURCE_KEY_EXPR),
        size.alias("size"),
        (F.lit(None) if priority is None else F.nanvl(priority, F.lit(0))).alias(
            "priority"
        ),
    )
    sampling_exprs = {
        "priority": (
            "ln(2 + size)" if priority is None else f"greatest(priority, {MARGIN}D)"
        ),
        "luck": f"(pmod(xxhash64({seed}, document.doc_id, size), {2**52}) + 0.5D) / {2**52}",
    }
    rows = with_columns(with_sizes, sampling_exprs)

    with ScratchSpace() as scratch:
        metadata = scratch.store(rows.drop("document"))
        sources = scratch.store(
            _allocate_source_targets(metadata, weights, total, max_copies, scratch)
        )
        with_targets = lookup_join(metadata, sources, "part", "inner")
        cutoffs = weighted_quantile_cutoffs(
            with_targets.select(
                "part", _pareto_rank().alias("key"), F.col("size").alias("weight")
            ),
            sources.selectExpr("part", "bigint(round(remainder)) AS wanted"),
            scratch,
        )
        sampling_plan = materialize(sources.join(cutoffs, "part", "left"))

    is_sampled = (F.col("remainder") > 0) & (
        _pareto_rank() <= F.coalesce("cut", F.lit(MAX_KEY))
    )
    copies = (F.col("whole_copies") + is_sampled.cast("int")).alias("copies")
    with_plan = lookup_join(rows, sampling_plan, "part")
    return with_plan.select("document.*", "size", "source_size", "target", copies)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    row = F.struct(*map(quoted, mixed.columns))
    return mixed.select(F.inline(F.array_repeat(row, F.col("copies"))))


def _allocate_source_targets(
    metadata: DataFrame,
    weights: DataFrame,
    total: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each source's target, split into ``whole_copies`` and a ``remainder`` to sample."""
    sizes = summarize(
        metadata,
        ["part"],
        source_size="sum(size)",
        # Sum as decimals so that the result does not depend on row order.
        mass="double(sum(CAST(size * priority AS decimal(38, 10))))",
    )
    valid_weights = weights.filter(f"weight > 0 AND {is_finite('weight')}")
    source_weights = summarize(valid_weights, [SOURCE_KEY_EXPR], weight="max(weight)")
    limits = {
        "weight": "coalesce(double(weight), 0)",
        "most": f"{max_copies} * source_size",
    }
    sources = scratch.store(
        with_columns(sizes.join(source_weights, "part", "left"), limits)
    )
    target_per_weight = _compute_target_per_weight(sources, total)
    return sources.selectExpr(
        "part",
        "source_size",
        "mass",
        f"IF(weight > 0, least(double(most), weight * double('{target_per_weight!r}')), 0) AS target",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS whole_copies",
        "target - whole_copies * source_size AS remainder",
    )


def _compute_target_per_weight(sources: DataFrame, total: float) -> float:
    """Find the target per unit weight by water-filling: uncapped sources absorb the excess."""
    target_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND most <= weight * {target_per_weight!r}D"
        num_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{total!r}D * sum(source_size) - sum(IF({is_capped}, most, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight:
            return float("inf")
        if num_capped == prev_num_capped:
            return target_per_weight
        target_per_weight = max(target_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _pareto_rank() -> Column:
    """Return ``q / (1 + q)`` scaled to the key range, where ``q`` is random odds / inclusion odds."""
    raw_probability = F.try_divide(
        F.col("priority") * F.col("remainder"), F.col("mass")
    )
    probability = F.least(F.greatest(raw_probability, F.lit(MARGIN)), F.lit(1 - MARGIN))
    odds_ratio = (F.col("luck") / (1 - F.col("luck"))) / (
        probability / (1 - probability)
    )
    return (odds_ratio / (1 + odds_ratio) * MAX_KEY).cast("long")

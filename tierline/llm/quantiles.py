"""Compute exact weighted quantiles for many groups at once, without sorting or shuffling rows."""

from pyspark.sql import DataFrame

from tierline.operators.aggregate import summarize
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace

MAX_KEY = 2**62
BINS = 4096


def weighted_quantile_cutoffs(
    df: DataFrame, targets_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find the ``cut`` per ``part`` where the total weight of ``key <= cut`` is nearest ``wanted``.

    ``df`` has ``part``, a ``key`` from 0 to ``MAX_KEY`` and an integer ``weight``. ``targets_df``
    has ``part`` and an integer ``wanted``. A part is omitted if its target covers all its weight.

    Each pass builds a weighted histogram of the remaining key range, then narrows the range to the
    bin where the cumulative weight reaches the target. Only the bins are shuffled, so skewed parts
    are safe. The search typically converges on one key in three passes, and always within six.
    """
    ranges_df = targets_df.selectExpr(
        "part", "wanted", "0L AS low", f"{MAX_KEY}L AS high"
    )
    while True:
        in_range_df = lookup_join(df, ranges_df, "part", "inner").filter(
            "key BETWEEN low AND high"
        )
        bins_df = summarize(
            in_range_df,
            ["part", "wanted", f"(key - low) DIV ((high - low) DIV {BINS} + 1) AS bin"],
            held="sum(weight)",
            low="min(key)",
            high="max(key)",
        )
        remaining_expr = (
            "wanted + held - sum(held) OVER (PARTITION BY part ORDER BY bin) AS wanted"
        )
        candidates_df = bins_df.selectExpr(
            "part", remaining_expr, "low", "high", "held"
        )
        ranges_df = scratch.store(candidates_df.filter("wanted >= 0 AND wanted < held"))
        if ranges_df.filter("low < high").isEmpty():
            return ranges_df.selectExpr(
                "part", "IF(2 * wanted >= held, low, low - 1) AS cut"
            )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the directory of the input tables.
All but the last preserve the input columns, regardless of their names. Every stage processes full
texts of any length and returns empty output for empty input. Only the second deduplicates rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import queries
from tierline.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tierline.llm.mixing import explode_copies
from tierline.session import ScratchSpace, materialize

INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose toxicity score is at or above the threshold.

    Null and empty texts are kept.
    """
    scored = queries.with_toxicity(_alias_passthrough_columns(docs), sf_dir)
    return _restore_original_columns(
        docs, scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate group.

    Texts without words and rows with a null ID are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    return _restore_original_columns(
        docs, queries.with_pseudonyms(_alias_passthrough_columns(docs))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Copies keep the original ID.

    Null is treated as a separate source. Texts without words do not count toward a source's size.
    """
    return _restore_original_columns(
        docs, explode_copies(queries.with_mix_copies(_alias_passthrough_columns(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the end token."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing out and rereading each result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that columns added by an operator cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in INPUT_COLUMNS else f"carried_{i}"
            for i, name in indexed_columns
        )
    )


def _restore_original_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Drop the columns added by an operator and restore the original column names."""
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )

"""Run the corpus operators with their production parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.embeddings import find_embedding_duplicates
from tierline.llm.jaccard import find_near_duplicate_groups
from tierline.llm.licences import fit_licence_model, scan_licences
from tierline.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from tierline.llm.packing import tokenize_and_split, pack_pieces
from tierline.llm.pseudonyms import pseudonymize
from tierline.llm.quality import fit_quality, score_quality
from tierline.llm.sharding import assign_shards
from tierline.llm.toxicity import fit_toxicity, score_toxicity
from tierline.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from tierline.session import materialize

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# These documents' labels are excluded from training so they can evaluate the toxicity model.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7

SOURCE_WEIGHTS = (3, 1, 2)
MIX_TOTAL = 1.5

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Anyone can reverse pseudonyms generated with the default. Set your own secret for real data.
SECRET_SETTING = "spark.tierline.pseudonymSecret"
DEMO_SECRET = "for trials only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def with_toxicity(documents: DataFrame, folder: str) -> DataFrame:
    """Add a ``toxicity`` score from a model trained on the labels that are not held out."""
    labels = read_table(documents.sparkSession, folder, "labels").filter(
        f"NOT ({IS_HELD_OUT})"
    )
    model = fit_toxicity(documents, labels.selectExpr("doc_id", "toxic AS label"))
    return score_toxicity(documents, model)


def with_pseudonyms(documents: DataFrame) -> DataFrame:
    """Pseudonymize PII using the secret from the session config."""
    return pseudonymize(
        documents, documents.sparkSession.conf.get(SECRET_SETTING, DEMO_SECRET)
    )


def with_mix_copies(documents: DataFrame, size_col: str | None = None) -> DataFrame:
    """Add the number of ``copies`` of each document in the training mix (at most two)."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(
        documents, weights, total=MIX_TOTAL, size=F.col(size_col) if size_col else None
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks_df = tokenize_and_split(
        documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack_pieces(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, clustered by metadata."""
    documents = read_table(spark, folder, "documents")
    manifest = assign_shards(documents, SHARD_DIMENSIONS, shards=SHARDS)
    shard_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return manifest.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return with_toxicity(read_table(spark, folder, "documents"), folder).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    documents = read_table(spark, folder, "documents")
    word_counts_df = materialize(
        documents.select("doc_id", "source", word_count("text").alias("words"))
    )
    return with_mix_copies(word_counts_df, "words").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing_plan(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence notices and, if it has any, its licence family."""
    documents = read_table(spark, folder, "documents")
    scanned_df = scan_licences(documents, fit_licence_model(documents))
    return scanned_df.selectExpr(
        "doc_id", "licence", "size(notices) AS n_notices", "notices"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and score, and whether it passes the filter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(documents, fit_quality(documents, labels)).drop("text")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of replaced values."""
    masked_df = with_pseudonyms(read_table(spark, folder, "documents"))
    return masked_df.selectExpr(
        "doc_id", "text", "size(pii_kinds) AS n_pseudonyms", "pii_kinds"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))

"""Corpus operators with production settings, as functions of a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import Vocabulary, encode_documents
from tillhouse.llm.chat import rotate_perspectives
from tillhouse.llm.decontamination import flag_leaks
from tillhouse.llm.encoders import WordEncoder
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.lsh_forest import LSHForestConfig
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.sharding import assign_shards, record_size
from tillhouse.llm.tables import (
    is_held_out,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages
from tillhouse.session import new_scratch_path

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 40


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different numbers and names."""
    docs = read_table(spark, data_dir, "documents")
    return flag_leaks(docs, read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to propagated host trust and distrust."""
    return classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as wavelet matrices, and summarise the stored documents."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER)),
        END_OF_DOCUMENT,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document's text."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per conversation and speaker, with loss masks."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    flagged = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return flagged.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS)), decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), LSHForestConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents, in id order, to 40 shards of nearly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every
    boundary.
    """
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
    )
    return assign_shards(sized, SHARDS).selectExpr(
        *sized.columns, "'bytes' AS law", "shard", "slot", "INT(NULL) AS grown_shard"
    )

"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
Its output is checkpointed to Parquet and read back, so losing an executor only requires
recomputing part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import Vocabulary, encode_documents
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.decontamination import drop_leaks
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import BYTE_RANKS
from tillhouse.llm.tables import (
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from tillhouse.llm.thinning import deduplicate_shared_lines
from tillhouse.llm.toxicity import drop_toxic, train_toxicity
from tillhouse.session import build_session, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data and drop documents scoring 0.5 or more.

    Null and empty texts get the lowest score. Without toxic examples nothing is dropped.
    Duplicate rows are kept or dropped together. As in the next three stages, extra columns are
    dropped and empty input produces empty output.
    """
    model = train_toxicity(docs, read_training_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by several sources and drop documents that become blank as a result.

    The first document containing a shared line keeps it, so one copy of a widely syndicated
    article survives. Its near duplicates on a few sites also keep the line, so the next stage can
    detect them. ``n_chars`` is recomputed for modified texts. Null and empty texts pass through
    unchanged, and duplicate rows are cleaned identically.
    """
    cleaned = deduplicate_shared_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("removed_lines") == 0
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null id are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with different numbers, names or units.

    Null and empty texts are kept. Rows with the same id are kept or dropped together.
    """
    return drop_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids`` and flag whether they decode back to its text.

    Null and empty texts produce no tokens.
    """
    encoded = encode_documents(
        docs, Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS)), decode=True
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new ``<output>/<stage name>`` directory. ``output`` defaults to a path
    in the shared scratch directory.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)

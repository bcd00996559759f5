"""Build training sequences from raw documents: quality filtering, deduplication, credential redaction and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return the
`documents` schema, with n_chars recomputed for modified texts; any other input column is dropped.
Null lang, source and n_chars values pass through, texts are never truncated, and empty input yields empty output.

Usage: `python corpus_pipeline.py run --tables FOLDER --output FOLDER`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.cli import main
from speciesmill.llm import queries
from speciesmill.llm.corpus import corpus_version, read_corpus, write_compressed
from speciesmill.llm.credentials import redact_credentials
from speciesmill.llm.line_dedup import drop_repeated_lines
from speciesmill.llm.quality import with_quality_score
from speciesmill.llm.simhash import drop_near_duplicates
from speciesmill.session import new_scratch_path
from speciesmill.sources.catalog import repartition_if_small
from speciesmill.sources.sinks import publish

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Rows are scored on their text only, with null treated as empty. The score threshold is inclusive.
    """
    scored_df = with_quality_score(
        repartition_if_small(docs.select(COLUMNS)),
        queries.get_corpus_quality_model(spark, sf_dir),
    )
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines seen earlier in the same or a previous document, and drop documents left blank.

    Texts that were already null or blank are kept. Duplicate rows count as one document and get the same result.
    """
    deduped_df = drop_repeated_lines(docs.select(COLUMNS))
    is_modified = F.col("lines_removed") > 0
    updated_df = deduped_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return updated_df.filter(~is_modified | F.col("text").rlike(r"\S")).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each SimHash group. Null and blank texts form a single group."""
    return drop_near_duplicates(
        docs.select(COLUMNS), queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their identifiers with a placeholder. No rows are dropped, and null texts stay null."""
    redacted_df = redact_credentials(
        docs.select(*COLUMNS, F.length("text").alias("length_before"))
    )
    length = F.length("text")
    n_chars = F.when(length != F.col("length_before"), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack in doc_id order, returning one row per chunk with its ids. Null text is treated as empty."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet for the next stage to read.

    Results go to the shared scratch directory, or to `corpus-VERSION/STAGE.parquet` under `output`. Given the same
    `output`, an interrupted run resumes after its last completed stage, unless the documents or labels have changed.
    """
    if output:
        checkpoint_dir = (
            f"{output}/corpus-{corpus_version(spark, sf_dir, 'documents', 'labels')}"
        )
    else:
        checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        publish(
            spark,
            checkpoint_dir,
            f"{name}.parquet",
            lambda path: write_compressed(stage(spark, docs, sf_dir), path),
        )
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))

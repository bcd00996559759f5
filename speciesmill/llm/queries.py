"""Full-table queries that run each operator with production settings, given a SparkSession and a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.llm.bpe import decode_ids, encode_texts
from speciesmill.llm.corpus import read_corpus
from speciesmill.llm.credentials import RULES, with_credentials
from speciesmill.llm.embedding_dedup import cluster_by_embedding
from speciesmill.llm.fingerprints import with_fingerprints
from speciesmill.llm.line_dedup import drop_repeated_lines
from speciesmill.llm.packing import PackingConfig, pack_in_order
from speciesmill.llm.quality import (
    QualityModel,
    train_quality_model,
    with_quality_score,
)
from speciesmill.llm.simhash import cluster_by_simhash
from speciesmill.llm.style_tree import extract_main_text
from speciesmill.llm.token_shards import SequenceLayout, write_token_shards
from speciesmill.llm.vocabularies import TOKEN_ID_DTYPE, read_vocabulary
from speciesmill.session import new_scratch_path
from speciesmill.sources.catalog import Tables, repartition_if_small

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
MIN_COSINE_SIMILARITY = 0.9
SEQUENCE_LENGTH = 4096
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def secret_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's strong finding counts by kind, a digest of those findings, and all reported spans.

    A strong finding spans its entire match, so the span of an assignment starts at the variable name.
    """
    kinds = F.lit([rule.kind for rule in RULES])

    def build_span(finding: Column) -> Column:
        start = F.when(finding.strong, finding.match_start).otherwise(finding.start)
        span_text = F.concat_ws(":", finding.kind, start, finding.end)
        return F.struct(
            start.alias("start"),
            F.array_position(kinds, finding.kind).alias("rule"),
            span_text.alias("text"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.array_sort(F.transform(findings, build_span))["text"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("credentials", lambda finding: finding.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return with_credentials(read_corpus(spark, tables)).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES if rule.strong),
        F.sha2(
            format_spans(F.filter("credentials", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def get_corpus_quality_model(spark: SparkSession, tables: Tables) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    return train_quality_model(
        read_corpus(spark, tables),
        read_corpus(spark, tables, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = repartition_if_small(read_corpus(spark, tables).select("doc_id", "text"))
    scored = with_quality_score(docs, get_corpus_quality_model(spark, tables))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_fingerprints(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's fingerprint, for use with `fingerprints.fingerprint_similarity`."""
    return with_fingerprints(
        repartition_if_small(read_corpus(spark, tables).select("doc_id", "text"))
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, tables: Tables, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    rank_file = read_vocabulary(BYTE_RANKS, tokenizer_folder)
    docs = repartition_if_small(read_corpus(spark, tables).select("doc_id", "text"))
    return decode_ids(encode_texts(docs, rank_file).drop("text"), rank_file).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token shards, by default to the shared folder, and return one row per sequence."""
    folder = folder or new_scratch_path(spark, "token-shards")
    layout = SequenceLayout(SEQUENCE_LENGTH, end_id=END_OF_TEXT, pad_id=END_OF_TEXT)
    rank_file = read_vocabulary(BYTE_RANKS, tokenizer_folder)
    return write_token_shards(
        read_corpus(spark, tables), folder, rank_file, layout
    ).withColumn("folder", F.lit(folder))


def page_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each web page's article text and its character count."""
    extracted = extract_main_text(
        repartition_if_small(read_corpus(spark, tables, "pages"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether it is the cluster representative."""
    return cluster_by_embedding(
        read_corpus(spark, tables, "embeddings"), MIN_COSINE_SIMILARITY
    )


def deduplicated_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Drop previously seen runs of lines from each document, and report its new length and the lines removed."""
    deduplicated = drop_repeated_lines(repartition_if_small(read_corpus(spark, tables)))
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def simhash_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    docs = repartition_if_small(read_corpus(spark, tables).select("doc_id", "text"))
    clusters = cluster_by_simhash(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token ids and their checksum."""
    tokenizer_file = read_vocabulary(WORD_TOKENIZER, tokenizer_folder)
    segments = pack_in_order(
        docs, tokenizer_file, END_OF_DOCUMENT, PackingConfig(SEQUENCE_LENGTH)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, tables: Tables, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each segment's position in its source document and in its training sequence."""
    return pack_documents(read_corpus(spark, tables), tokenizer_folder).drop(
        "token_ids"
    )

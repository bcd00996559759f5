"""Corpus table schemas, I/O helpers and document keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators.joins import broadcast_if_small
from speciesmill.session import new_scratch_path
from speciesmill.sources.catalog import Tables, read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(
    spark: SparkSession, tables: Tables, table_name: str = "documents"
) -> DataFrame:
    return read_parquet(
        spark, SCHEMAS[table_name], table_path(spark, tables, table_name)
    )


def corpus_version(spark: SparkSession, tables: Tables, *table_names: str) -> str:
    """Return a hash of the tables' file paths, sizes and modification times that changes when any of them does."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = reduce(
        DataFrame.union,
        (read_corpus(spark, tables, name).select(file_hash) for name in table_names),
    )
    return file_hashes.distinct().agg(F.hex(F.bit_xor("file"))).first()[0] or "empty"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Return the key that identifies documents and sorts them by doc_id (nulls last), then by text hash.

    Rows with the same doc_id and text are the same document. The key is never null, so it is safe as a join key.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, value_col: Column | str, output_col: str
) -> DataFrame:
    """Left join `value_col` from `results` onto the documents as `output_col`. Unmatched documents get null.

    `results` must have at most one row per key in its `document` column. If its measured size is small enough,
    it is broadcast to avoid shuffling the texts.
    """
    key_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_found")
    lookup = broadcast_if_small(
        results.select("document", value_col).toDF(key_col, result_col)
    )
    joined = docs.join(lookup, document_key() == F.col(key_col), "left")
    return joined.withColumn(output_col, F.col(result_col)).drop(key_col, result_col)


def write_compressed(df: DataFrame, path: str) -> None:
    """Write zstd-compressed Parquet, using small row groups to limit task memory when reading long texts."""
    df.write.options(
        **{"compression": "zstd", "parquet.block.size": 32 * 1024 * 1024}
    ).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed once and readers can prune columns."""
    path = new_scratch_path(df.sparkSession, label)
    write_compressed(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Remove spans of lines that occurred earlier in the corpus, using winnowing (Schleimer et al., 2003).

A window is a minimal span of lines long enough to deduplicate. Its fingerprint is its minimum line hash, so two
occurrences of the same span are guaranteed to select the same anchor line. Anchors are shuffled together with the
hashes of their neighbours. Positions are joined on the fingerprint, and each match is extended left and right over
those neighbours. Matches are grouped rather than paired: a line shared by a third of the corpus costs one row per
position, and a match is found regardless of which earlier document contains it.

A short line can recur by chance, so it does not form a window on its own. The hashes of all short lines are also
counted, and frequent ones are treated as boilerplate regardless of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from speciesmill.errors import require_positive
from speciesmill.llm.batches import make_scalar_udf
from speciesmill.llm.corpus import (
    join_document_results,
    document_key,
    unique_column_name,
    materialize,
    utf8,
)
from speciesmill.operators.joins import skew_aware_join

MIN_LINES = 2
MIN_WORDS = 20
MIN_OCCURRENCES = 3

_HASH_BYTES = 16
_ANCHORS_SCHEMA = (
    "array<struct<fingerprint: binary, needed: int, before: binary, after: binary, "
    "reaches: array<struct<left: int, right: int, first_line: int, last_line: int, next_line: int>>>>"
)


def find_duplicate_spans(
    docs: DataFrame,
    least_lines: int = MIN_LINES,
    least_words: int = MIN_WORDS,
    least_count: int | None = MIN_OCCURRENCES,
) -> DataFrame:
    """Return one row per span that `drop_repeated_lines` removes.

    The columns are doc_id, first_line and last_line (zero-based, inclusive), plus source_doc_id and source_line, which
    locate the first occurrence of the start of the span.
    """
    return _find_spans_to_drop(docs, least_lines, least_words, least_count).select(
        "document.doc_id",
        "first_line",
        "last_line",
        F.col("source.document.doc_id").alias("source_doc_id"),
        F.col("source.first_line").alias("source_line"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    least_lines: int = MIN_LINES,
    least_words: int = MIN_WORDS,
    least_count: int | None = MIN_OCCURRENCES,
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate span and add a `lines_removed` count.

    A span qualifies if it has at least `least_lines` lines or at least `least_words` words. So does any single line
    that occurs at least `least_count` times in the corpus, unless `least_count` is None. Lines are compared after
    stripping ASCII whitespace, and blank lines neither count towards a span nor break it. Occurrences are ordered by
    doc_id (nulls last, ties broken by a digest of the text) and then by starting line.

    All rows and their other columns are preserved, even if every line is removed. Null and empty texts are unchanged,
    and long texts are not truncated. Rows with the same doc_id and text count as one document and get the same result.
    An existing lines_removed column is overwritten. Empty input produces empty output.
    """
    spans_by_doc = _find_spans_to_drop(
        docs, least_lines, least_words, least_count
    ).groupBy("document")
    spans_df = spans_by_doc.agg(
        F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("runs")
    )
    spans_col = unique_column_name(docs, "_deleted")
    lines_col = unique_column_name(docs, "_lines")
    first_lines = F.col(spans_col)["first_line"]
    last_lines = F.col(spans_col)["last_line"]
    retained_slices = F.zip_with(
        F.array_prepend(last_lines, -1),
        F.array_append(first_lines, F.size(lines_col)),
        lambda prev_last, next_first: F.slice(
            lines_col, prev_last + 2, next_first - prev_last - 1
        ),
    )
    num_removed = F.aggregate(
        spans_col,
        F.lit(0),
        lambda acc, span: acc + span["last_line"] - span["first_line"] + 1,
    )
    return (
        join_document_results(docs, spans_df, "runs", spans_col)
        .withColumn(
            lines_col, F.when(F.col(spans_col).isNotNull(), F.split("text", "\n"))
        )
        .withColumns(
            {
                "text": F.coalesce(
                    F.array_join(F.flatten(retained_slices), "\n"), "text"
                ),
                "lines_removed": F.coalesce(num_removed, F.lit(0)),
            }
        )
        .drop(spans_col, lines_col)
    )


def iter_minimal_spans(
    word_counts: Sequence[int], least_lines: int, least_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest qualifying span that starts at each line, and the shortest that ends at it.

    Together these cover every line of every qualifying span. Spans are (first, last) pairs and may be yielded twice.
    """
    for line in range(len(word_counts)):
        for step in (1, -1):
            cursor, total_words = line, 0
            while 0 <= cursor < len(word_counts):
                total_words += word_counts[cursor]
                if total_words >= least_words or abs(cursor - line) + 1 >= least_lines:
                    yield (line, cursor) if step == 1 else (cursor, line)
                    break
                cursor += step


def winnow(
    text: bytes, least_lines: int, least_words: int, least_count: int | None = None
) -> list[tuple]:
    """Return the lines with the minimum hash in some window, each with its neighbours' hashes and window extents.

    These anchors need two occurrences to match. If `least_count` is set, every short line is also appended as a
    standalone anchor that needs that many occurrences.
    """
    lines = {
        line_no: line
        for line_no, raw in enumerate(text.split(b"\n"))
        if (line := raw.strip())
    }
    line_nos = [*lines, len(text) + 1]
    hashes = list(map(xxh3_128_digest, lines.values()))
    word_counts = [len(line.split(None, least_words)) for line in lines.values()]
    spans_by_anchor: dict[int, list[tuple[int, int]]] = {}
    for first, last in sorted(
        set(iter_minimal_spans(word_counts, least_lines, least_words))
    ):
        spans_by_anchor.setdefault(
            hashes.index(min(hashes[first : last + 1]), first), []
        ).append((first, last))
    anchors = [
        (
            hashes[idx],
            2,
            b"".join(reversed(hashes[spans[0][0] : idx])),
            b"".join(hashes[idx + 1 : max(last for _, last in spans) + 1]),
            [
                (
                    idx - first,
                    last - idx,
                    line_nos[first],
                    line_nos[last],
                    line_nos[last + 1],
                )
                for first, last in spans
            ],
        )
        for idx, spans in spans_by_anchor.items()
    ]
    return anchors + [
        (
            hashes[idx],
            least_count,
            b"",
            b"",
            [(0, 0, line_nos[idx], line_nos[idx], line_nos[idx + 1])],
        )
        for idx, word_count in enumerate(word_counts)
        if least_count and word_count < least_words
    ]


def _find_spans_to_drop(
    docs: DataFrame, least_lines: int, least_words: int, least_count: int | None
) -> DataFrame:
    require_positive(least_lines=least_lines, least_words=least_words)
    if least_count is not None:
        require_positive(least_count=least_count)
    select_anchors = partial(
        winnow,
        least_lines=least_lines,
        least_words=least_words,
        least_count=least_count,
    )
    anchors_expr = make_scalar_udf(
        docs.sparkSession, lambda: select_anchors, _ANCHORS_SCHEMA
    )(utf8())
    doc_anchors_df = docs.select(
        document_key().alias("document"), anchors_expr.alias("anchors")
    )
    anchors_df = materialize(
        doc_anchors_df.select("document", F.inline("anchors")), "line-anchors"
    )
    anchor_keys = ["fingerprint", "needed"]
    is_frequent = F.col("count") >= F.col("needed")
    frequent_df = (
        anchors_df.groupBy(*anchor_keys).count().filter(is_frequent).drop("count")
    )
    matched_df = skew_aware_join(anchors_df, frequent_df, anchor_keys, "semi")

    def slice_context(hashes_col: str, num_lines_col: str) -> Column:
        return F.substring(
            F.col(hashes_col), F.lit(1), F.col(num_lines_col) * _HASH_BYTES
        )

    join_keys = [*anchor_keys, "before", "after"]
    position = F.struct("document", "first_line")
    context_cols = {
        "before": slice_context("before", "left"),
        "after": slice_context("after", "right"),
    }
    spans_df = (
        matched_df.select("*", F.inline("reaches"))
        .withColumns(context_cols)
        .drop("reaches", "left", "right")
    )
    # Duplicate rows count as one document and must not inflate its line frequencies.
    spans_df = materialize(spans_df.distinct(), "line-matches")
    sources_df = spans_df.groupBy(*join_keys).agg(
        F.min(position).alias("source"), F.count("*").alias("count")
    )
    duplicates_df = skew_aware_join(
        spans_df, sources_df.filter(is_frequent), join_keys, "inner"
    ).filter(position > F.col("source"))

    # Merge matches that overlap, or are separated only by blank lines, into one span.
    doc_window = Window.partitionBy("document").orderBy("first_line", "last_line")
    prev_max_end = F.max("next_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = duplicates_df.withColumn(
        "opens", F.coalesce(F.col("first_line") > prev_max_end, F.lit(True))
    )
    return (
        flagged_df.withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("document", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.min(F.struct("first_line", "source"))["source"].alias("source"),
        )
    )

"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, with a node per element path. A node whose children always have the same
style and whose text repeats across many pages is boilerplate; a node that varies is important. The tree is a table
built by two aggregations, so even a host with a third of all pages causes no skew. Branches are then pruned once per
distinct layout, and each page keeps the text blocks under the remaining nodes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.llm.batches import make_scalar_udf
from speciesmill.llm.corpus import materialize, utf8, text_or_empty
from speciesmill.llm.dom import PAGE, parse_page
from speciesmill.llm.pruning import kept_nodes
from speciesmill.operators.joins import broadcast_if_small, skew_aware_join

IMPORTANCE_THRESHOLD = 0.5


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Return page_id, url and the article `text` extracted from the full `html` of each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order; a line break ends a block. Null or empty HTML, or HTML without an article, yields empty
    text, and malformed markup is closed as a browser would close it. Hosts are compared in lowercase. A page whose
    URL is null or has no host is treated as its own site. Duplicate pages count once in the tree but are preserved in
    the output, as are rows with a null page_id. If branches tie on importance, the first is the main branch. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = pages.sparkSession
    parse_udf = make_scalar_udf(spark, lambda: _parse_page_record, PAGE)
    source = F.struct(
        _site_key().cast("binary").alias("site"), utf8("html").alias("html")
    )
    parsed = pages.select("page_id", "url", parse_udf(source).alias("page")).select(
        "page_id", "url", "page.*"
    )
    parsed = materialize(parsed, "parsed-pages")

    layout_nodes = parsed.select(
        "layout", F.posexplode("nodes").alias("place", "own")
    ).select("layout", "place", "own.*")
    scored = skew_aware_join(
        layout_nodes.distinct(), build_site_style_tree(parsed), ["node"], "inner"
    )
    node_stats = F.struct(
        "parent",
        "label",
        "role",
        "styles",
        "presentation",
        "content",
        "chars",
        "link_chars",
    )
    sorted_nodes = F.array_sort(
        F.collect_list(F.struct("place", node_stats.alias("figures")))
    )["figures"]
    prune_udf = make_scalar_udf(
        spark, lambda: partial(kept_nodes, threshold=threshold), "array<boolean>"
    )
    keep_masks = (
        scored.groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
        .select("layout", prune_udf("nodes").alias("kept"))
    )

    pages_with_masks = skew_aware_join(
        parsed, broadcast_if_small(keep_masks), ["layout"], "inner"
    )
    content_blocks = F.filter("blocks", lambda block: F.col("kept")[block["place"]])
    return pages_with_masks.select(
        "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
    )


def build_site_style_tree(parsed: DataFrame) -> DataFrame:
    """Return one row per node of each site, with its style count, two importance scores and mean characters per page.

    For a node on m pages, logarithms use base m. `presentation` is the entropy of the styles. Text that appears on c
    of those pages has entropy log c, and `content` is 1 minus its length-weighted mean. Both scores are 1 when m = 1.
    """
    distinct_pages = parsed.select("content", "features").dropDuplicates(["content"])
    is_style = F.col("chars") == 0
    features = (
        distinct_pages.select(F.inline("features"))
        .groupBy("node", "feature", is_style.alias("is_style"))
        .agg(
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    nodes = features.groupBy("node").agg(
        F.count_if("is_style").alias("styles"),
        F.sum(F.when(F.col("is_style"), F.col("pages"))).alias("pages"),
        F.sum(F.when(F.col("is_style"), F.col("pages") * F.log("pages"))).alias(
            "style_logs"
        ),
        F.sum(F.col("chars") * F.log("pages")).alias("text_logs"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
    )

    def compute_importance(log_sum_col: str, total_col: str) -> Column:
        repetition_score = F.try_divide(
            F.col(log_sum_col), F.col(total_col) * F.log("pages")
        )
        return F.round(1 - F.coalesce(repetition_score, F.lit(0.0)), 9)

    return nodes.select(
        "node",
        "styles",
        compute_importance("style_logs", "pages").alias("presentation"),
        compute_importance("text_logs", "chars").alias("content"),
        (F.col("chars") / F.col("pages")).alias("chars"),
        (F.col("link_chars") / F.col("pages")).alias("link_chars"),
    )


def _site_key() -> Column:
    authority_pattern = (
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    host = F.lower(F.regexp_extract(text_or_empty("url"), authority_pattern, 1))
    return F.when(host != "", host).otherwise(
        F.concat(F.lit("/"), F.xxhash64("html").cast("string"))
    )


def _parse_page_record(source: dict[str, bytes]) -> tuple:
    return parse_page(
        source["site"].decode(errors="replace"), source["html"].decode(errors="replace")
    )

"""Credential detection and redaction using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are always reported.
Weak matches, such as a username, a host or a long random string, are harmless alone and are reported only
if a complementary part appears in the same paragraph.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.llm.corpus import (
    join_document_results,
    document_key,
    unique_column_name,
)
from speciesmill.session import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"
MAX_LINK_DISTANCE = 256
REDACTION_MARKER = "<redacted>"


class CredentialRule(NamedTuple):
    """A rule whose span is its one capture group, which must end the match and have at least `shortest` characters."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_CHAR = "[A-Za-z0-9+/_.=-]"
_VALUE_CHAR = r"""[^\s"',;&<>]"""
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}*[{char_range}])" for char_range in ("a-z", "A-Z", "0-9")
)
_HOST_PATTERN = "[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]++)?"

RULES = (
    CredentialRule(
        "assign",
        SECRET,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_TOKEN_CHAR}+)",
        strong=True,
        shortest=6,
    ),
    CredentialRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong=True),
    CredentialRule("hex", SECRET, "([0-9a-f]{24,})", strong=True),
    CredentialRule(
        "opaque",
        SECRET,
        rf"""(?<![^\s"'=:,(>])(?={_BASE64_CHAR}{{32}})(?!//){_MIXED_CHARS_LOOKAHEAD}({_BASE64_CHAR}+={{0,2}})""",
    ),
    CredentialRule(
        "passcode",
        SECRET,
        f"(?<![A-Za-z])(?i:password|passwd|pass|pwd|pin){_ASSIGNMENT_PATTERN}({_VALUE_CHAR}+)",
    ),
    CredentialRule("userinfo", SECRET, r"://[^\s:/@]*+:([^\s/@<>]++)(?=@)"),
    CredentialRule(
        "account",
        IDENTIFIER,
        f"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|account(?:_?name)?|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}"
        "(?!AKIA[A-Z0-9]{16})([A-Za-z0-9@._+-]+)",
    ),
    CredentialRule("session", IDENTIFIER, "(ASIA[A-Z0-9]{16,})"),
    CredentialRule("url", ENDPOINT, rf"://(?:[^\s/@]*+@)?({_HOST_PATTERN})"),
    CredentialRule(
        "host",
        ENDPOINT,
        f"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}({_HOST_PATTERN})(?!://)",
    ),
    CredentialRule("blank line", SCOPE_END, r"(\n[\x20\t\r]*\n\s*)"),
)

# A text can only produce results if it contains a strong match or a secret. Each of those rules is covered by one of
# these prefilters, which are much cheaper to evaluate than the full patterns.
_RULE_PREFILTERS = {
    r"""[:=](?<=(?i:word|wd|secret|token|key|pass|pin|["'\x20]).)""": (
        "assign",
        "passcode",
    ),
    f"{_BASE64_CHAR}{{20}}": ("access", "hex", "opaque"),
    "://": ("userinfo",),
}


def with_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `credentials` column listing the detected parts, sorted by start offset and then by order in RULES.

    Each part is (start, kind, end, role, strong, linked_to, match_start). Offsets are zero-based code points and `end`
    is exclusive. `start` is the offset of the value, and `match_start` is that of the full match, including any prefix
    such as `token=`. `linked_to` is the start of the nearest complementary part in the same paragraph at any distance
    (the earlier one on a tie), or null. Secrets complement identifiers and endpoints, and vice versa.
    `reach` is the maximum distance in code points for pairwise comparison; it does not affect the result.

    Texts are searched in full; null and empty texts get an empty array. All rows are preserved, including duplicates
    and rows with a null or non-unique doc_id. An existing `credentials` column is replaced. Empty input produces
    empty output.
    """
    part = F.struct(
        "start", "kind", "end", "role", "strong", "linked_to", "match_start"
    )
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("start", "rule", part.alias("part")))
    )["part"]
    parts_by_doc = (
        _detect_credentials(docs, reach)
        .groupBy("document")
        .agg(sorted_parts.alias("parts"))
    )
    joined = join_document_results(docs, parts_by_doc, "parts", "credentials")
    return joined.withColumn("credentials", F.coalesce("credentials", F.array()))


def redact_credentials(
    docs: DataFrame, marker: str = REDACTION_MARKER, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each detected secret and identifier in `text` with `marker`. Endpoints are not redacted.

    Overlapping parts share one marker. All rows are preserved, and other columns and null texts are unchanged.
    """
    parts = _detect_credentials(docs, reach).filter(F.col("role") != ENDPOINT)
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("first_byte", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_end = F.col("covered")
    preceding_gap = F.struct(
        F.coalesce(covered_end, F.lit(0)).alias("start"),
        F.col("first_byte").alias("end"),
    )
    unredacted_ranges = (
        parts.withColumn("covered", F.max("end_byte").over(preceding_window))
        .groupBy("document")
        .agg(
            F.collect_list(
                F.when(
                    covered_end.isNull() | (covered_end < F.col("first_byte")),
                    preceding_gap,
                )
            ).alias("gaps"),
            F.max("end_byte").alias("tail"),
        )
    )
    plan_col = unique_column_name(docs, "_plan")
    bytes_col = unique_column_name(docs, "_raw")
    with_plan = join_document_results(
        docs,
        unredacted_ranges,
        F.struct(F.array_sort("gaps").alias("gaps"), "tail"),
        plan_col,
    )

    # Slice by byte offset, since slicing by code point rescans the text from the start for every segment.
    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(
            F.col(bytes_col), (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    segments = F.transform(
        F.col(plan_col)["gaps"], lambda gap: slice_bytes(gap["start"], gap["end"])
    )
    redacted = F.concat_ws(
        marker, segments, slice_bytes(F.col(plan_col)["tail"], F.length(bytes_col))
    )
    return (
        with_plan.withColumn(
            bytes_col, F.when(F.col(plan_col).isNotNull(), F.col("text").cast("binary"))
        )
        .withColumn(
            "text", F.when(F.col(plan_col).isNull(), F.col("text")).otherwise(redacted)
        )
        .drop(plan_col, bytes_col)
    )


def _detect_credentials(docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus weak matches with a complementary part in the same paragraph."""
    require_positive(reach=reach)
    parts = checkpoint(_find_candidates(docs))

    # Binning by offset turns the range join into an equi-join with a bounded number of matches per part.
    def explode_to_bins(margin: int, side: str, secret_key: Column) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - margin) / reach),
            F.floor((F.col("end") + margin) / reach),
        )
        payload = F.struct(
            *(name for name in parts.columns if name not in ("document", "scope"))
        )
        join_keys = (
            "document",
            "scope",
            F.explode(bins).alias("cell"),
            secret_key.alias("secret"),
        )
        return parts.select(*join_keys, payload.alias(side))

    left_parts = explode_to_bins(reach, "part", F.col("role") != SECRET)
    right_parts = explode_to_bins(0, "other", F.col("role") == SECRET)
    gap = F.greatest(
        F.col("other.start") - F.col("part.end"),
        F.col("part.start") - F.col("other.end"),
    )
    nearest = F.min(
        F.when(
            gap <= reach,
            F.struct(gap.alias("gap"), F.col("other.start").alias("start")),
        )
    )
    is_secret = F.col("role") == SECRET
    fallback_link = F.when(is_secret, _nearest_in_paragraph(~is_secret)).otherwise(
        _nearest_in_paragraph(is_secret)
    )
    return (
        left_parts.join(right_parts, ["document", "scope", "cell", "secret"], "left")
        .groupBy("document", "scope", "part")
        .agg(nearest["start"].alias("linked_to"))
        .select("document", "scope", "part.*", "linked_to")
        .withColumn("linked_to", F.coalesce("linked_to", fallback_link))
        .filter(F.col("strong") | F.col("linked_to").isNotNull())
    )


def _nearest_in_paragraph(is_complement: Column) -> Column:
    """Return the start of the paragraph's nearest complement (earlier on a tie), assuming none overlaps this part."""
    start = F.col("start")
    end = F.col("end")
    paragraph_window = Window.partitionBy("document", "scope")
    # Both window frames start at unboundedPreceding. One ending at unboundedFollowing would be recomputed per row.
    before = F.max(
        F.when(is_complement, F.struct(end, (end - start).alias("length")))
    ).over(paragraph_window.orderBy(start))
    after = F.min(F.when(is_complement, start)).over(
        paragraph_window.orderBy(start.desc())
    )
    after_is_nearer = before.isNull() | (after - end < start - before["end"])
    return F.when(after_is_nearer, after).otherwise(before["end"] - before["length"])


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per rule match, with its offsets and paragraph index.

    Spark's regex extraction returns no offsets, so they are computed as running sums of match and gap lengths. A weak
    match is dropped if an earlier rule matched the same span with the same role.
    """
    text = F.col("text")
    patterns = {rule.kind: rule.pattern for rule in RULES}
    conditions = (
        text.rlike(prefilter) & text.rlike("|".join(map(patterns.get, kinds)))
        for prefilter, kinds in _RULE_PREFILTERS.items()
    )
    candidate_docs = docs.filter(reduce(or_, conditions))
    matches = F.concat(
        *(
            _extract_match_lengths(rule_index, rule)
            for rule_index, rule in enumerate(RULES)
        )
    )
    match_lengths = candidate_docs.select(
        document_key().alias("document"), matches.alias("matches")
    ).dropDuplicates(["document"])

    running_window = (
        Window.partitionBy("document", "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rule = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in r._asdict().items()))
            for r in RULES
        )
    )
    rule = rule[F.col("rule")]
    with_offsets = match_lengths.select("document", F.inline("matches")).withColumns(
        {
            "end": F.sum("advance.chars").over(running_window),
            "end_byte": F.sum("advance.bytes").over(running_window),
        }
    )
    spans = with_offsets.filter(F.col("span.chars") >= rule["shortest"]).select(
        "document",
        "rule",
        *(rule[name].alias(name) for name in ("kind", "role", "strong")),
        (F.col("end") - F.col("span.chars")).alias("start"),
        "end",
        (F.col("end") - F.col("match_chars")).alias("match_start"),
        (F.col("end_byte") - F.col("span.bytes")).alias("first_byte"),
        "end_byte",
    )
    paragraph_index = F.count_if(F.col("role") == SCOPE_END).over(
        Window.partitionBy("document").orderBy("start")
    )
    is_first_rule = F.col("rule") == F.min("rule").over(
        Window.partitionBy("document", "start", "end", "role")
    )
    with_scope = spans.withColumns(
        {"scope": paragraph_index, "counts": F.col("strong") | is_first_rule}
    )
    return with_scope.filter(F.col("counts") & (F.col("role") != SCOPE_END)).drop(
        "counts"
    )


def _extract_match_lengths(rule_index: int, rule: CredentialRule) -> Column:
    """Return each match's length, its span length, and its end offset relative to the end of the previous match."""

    def sum_lengths(*texts: Column) -> Column:
        return F.struct(
            sum(map(F.length, texts)).alias("chars"),
            sum(map(F.octet_length, texts)).alias("bytes"),
        )

    segments = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("span"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(rule_index).alias("rule"),
            index.alias("index"),
            sum_lengths(segment["gap"], segment["match"]).alias("advance"),
            sum_lengths(segment["span"]).alias("span"),
            F.length(segment["match"]).alias("match_chars"),
        ),
    )

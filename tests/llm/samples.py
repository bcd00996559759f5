"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from speciesmill.sources.catalog import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "Zoë's café, naïve façade. İstanbul ΟΔΟΣ Straße! é ́x ǅ ŉ",
    "漢字かな交じり文。句読点、あり！ 😀👩‍👩‍👧 \U0001d518 end",
    "tabs\tand\r\nline ends\n\n\n  indented no-break \x1c\x85 \x00nul",
    "It's they're we'll I'D 'tis 1,204.50 x=y+2... <|endoftext|> <|startoftext|>.",
    "a" * 5000,
    "ab" * 3000,
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score document _document _found node parent root run bucket shard tree fingerprint _fingerprints token_ids "
    "decoded credentials _plan _raw _lines _deleted _stays lines_removed component_id kept digest layout page count "
    "start end length offset position label draw key row"
).split()


def make_documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]
    return create_small_df(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("own")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def word(rng: random.Random) -> str:
    return "".join(rng.choices("aeioulnrstdmkp", k=rng.randint(2, 9)))


def random_sentence(rng: random.Random, num_words: int | None = None) -> str:
    return (
        " ".join(word(rng) for _ in range(num_words or rng.randint(4, 18))).capitalize()
        + "."
    )


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(random_sentence(rng) for _ in range(num_sentences))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

"""Corpus pipeline tests using cases built from the sample documents. The test texts and secret are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from speciesmill import cli
from speciesmill.llm.corpus import SCHEMAS, materialize
from speciesmill.sources.catalog import create_small_df
from tests.helpers import read_input_rows, rows, read_output_rows
from tests.llm.samples import with_conflicting_columns

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def run_stages(spark, docs_df, tables):
    """Run each stage with conflicting columns added to its input and return the output rows by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), tables), name
        )
        assert name == "packing" or docs_df.columns == COLUMNS
        results[name] = rows(docs_df)
    return results


@pytest.fixture(scope="module")
def planted(tables):
    high_quality_ids = {
        row["doc_id"]
        for row in read_input_rows(tables, "labels")
        if row["quality"] == 1
    }
    texts = (
        doc["text"]
        for doc in read_input_rows(tables, "documents")
        if doc["doc_id"] in high_quality_ids
    )
    lines = {
        line[:30]: line
        for text in texts
        for line in text.split("\n")
        if len(line) > 600 and "=" not in line
    }
    a, b, c, d, e, *remaining_lines = lines.values()
    long_text = " ".join(remaining_lines[:40])
    return {
        1: f"{a}\n{b}",
        2: a.replace(" ", " | "),
        3: f"{a}\n{b}",
        4: f"{c}\n{b}",
        5: long_text,
        6: f"{long_text} The",
        7: f'{d} token = "madeup123456"',
        8: None,
        9: "",
        None: e,
    }


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tables, planted, tokenizer_file
):
    records = [
        {"doc_id": i, "text": text, "n_chars": text and len(text) or None}
        for i, text in planted.items()
    ]
    results = run_stages(
        spark,
        create_small_df(spark, [*records, records[0]], SCHEMAS["documents"]),
        tables,
    )
    texts = {
        name: {row["doc_id"]: row.get("text") for row in stage_rows}
        for name, stage_rows in results.items()
    }

    assert {i for i in planted if i not in texts["quality_classifier"]} - {8, 9} == {2}
    assert set(texts["quality_classifier"]) - set(texts["line_dedup"]) == {3}
    assert texts["line_dedup"][4] == planted[4].split("\n")[0]
    assert set(texts["line_dedup"]) - set(texts["simhash_near_dedup"]) - {9} == {6}
    assert len(results["simhash_near_dedup"]) == len(texts["simhash_near_dedup"])
    final_texts = texts["secret_scans"]
    assert final_texts == texts["simhash_near_dedup"] | {
        7: planted[7].replace("madeup123456", "<redacted>")
    }
    assert all(final_texts[i] == planted[i] for i in (1, 5, None))
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results["secret_scans"]
        if row["text"]
    )

    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    for doc_id, text in final_texts.items():
        packed_token_count = sum(
            piece["length"] for piece in results["packing"] if piece["doc_id"] == doc_id
        )
        assert (
            packed_token_count
            == len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )


def test_interrupted_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, output, monkeypatch
):
    def make_stage(name):
        def apply(spark, docs_df, tables):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise KeyboardInterrupt
            return docs_df

        return name, apply

    def append_row(table, doc_id):
        create_small_df(spark, [{"doc_id": doc_id}], SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet", "append"
        )

    def run_pipeline():
        assert (
            cli.main(
                ["run", "--tables", str(tmp_path), "--output", output],
                {"run": corpus_pipeline.run},
            )
            == 0
        )
        return sorted(
            row["doc_id"] for row in read_output_rows(spark, f"{output}/results", "run")
        )

    started_stages = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    append_row("documents", 1)
    append_row("labels", 1)
    with pytest.raises(KeyboardInterrupt):
        run_pipeline()
    assert run_pipeline() == [1] and started_stages == ["first", "second", "second"]
    append_row("documents", 2)
    assert run_pipeline() == [1, 2] and started_stages[3:] == ["first", "second"]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    for name in ("documents", "labels"):
        create_small_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []

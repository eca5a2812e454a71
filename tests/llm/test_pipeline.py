import json

import pytest

import corpus_pipeline
from arrears.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_inputs(spark, input_dir, rows):
    docs = create_small_df(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )
    add_conflicting_columns(docs).write.parquet(f"{input_dir}/documents.parquet")
    create_small_df(
        spark, [(0, generate_text(30, 50))], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The password is synthetic test data.
    texts = [
        generate_text(3_000, 1),
        generate_text(3_000, 1) + " more",
        generate_text(10, 2),
        f"{generate_text(40, 3)} {generate_text(30, 50)}",
        None,
    ]
    write_inputs(
        spark,
        tmp_path,
        enumerate([*texts, f"{generate_text(80, 4)} password: not-a-real-one"]),
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        (doc_id, text, len(text), True)
        for doc_id, text in [(0, texts[0]), (5, f"{generate_text(80, 4)} [REDACTED]")]
    ]
    assert (
        collect_sorted_rows(
            result_df.selectExpr(
                "doc_id", "text", "n_chars", "round_trips AND n_tokens > 0"
            )
        )
        == expected
    )


def test_all_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path):
    docs = write_inputs(spark, tmp_path, EDGE_CASE_ROWS)
    empty_df = write_inputs(spark, tmp_path / "empty", [])
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, [6, 11, 15, 15, 15], strict=True
    ):
        result_df = stage(spark, docs, str(tmp_path))
        assert len(result_df.collect()) == expected_count, name
        assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs.dtypes
        assert stage(spark, empty_df, str(tmp_path)).collect() == []


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    write_inputs(spark, tmp_path, enumerate(["one", "two", "three"]))
    argv = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    calls = []

    def first_stage(spark, docs, input_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, input_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs.filter("doc_id > 2")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first", "second", "second"]
    assert json.loads((tmp_path / "out/documents_kept.json").read_text()) == {
        "input": 3,
        "first": 2,
        "second": 0,
    }

    new_items_df = create_small_df(
        spark, [(1, generate_text(30, 51))], "item_id bigint, text string"
    )
    new_items_df.write.mode("append").parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.main(argv)
    assert calls[3:] == ["first", "second"]

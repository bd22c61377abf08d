"""End-to-end tests for the corpus pipeline, and parity tests for queries with a SQL equivalent."""

import pytest

import corpus_pipeline
from offerlens.llm import queries, queries_sql
from offerlens.llm.pieces import decode_pieces, tokenizer_file
from tests.helpers import assert_same_rows, make_df, run_sql, collect_tuples
from tests.llm.corpora import TextGenerator, make_docs_with_conflicting_columns


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_dedup, queries_sql.NEAR_DEDUP),
        (queries.decontamination, queries_sql.DECONTAMINATION),
    ],
    ids=["near_dedup", "decontamination"],
)
def test_query_matches_sql(spark, data_dir, query, statement):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    generator = TextGenerator(16)
    lines = [" ".join(generator.words(80)) for _ in range(60)]
    clean = dict(enumerate(lines[:30]))
    # Synthetic bad records: low-quality text, an exact duplicate, a near-duplicate line,
    # a duplicate with different line breaks, a leaked benchmark item and a null.
    low_quality = {
        100 + n: line.replace(" ", "### ") for n, line in enumerate(lines[30:50])
    }
    injected = {
        200: lines[0],
        201: f"{lines[50]}\n{lines[1]} more",
        202: lines[2][:300] + lines[2][300:].replace(" ", "\n", 1),
        203: f"{lines[51]} {lines[52]}",
        204: None,
    }
    texts = clean | low_quality | injected
    tables = {
        "documents": (
            [(n, text, None, text and len(text)) for n, text in texts.items()],
            "doc_id bigint, text string, lang string, n_chars bigint",
        ),
        "labels": (
            [(n, int(n in clean)) for n in range(112)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(0, lines[52])], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = decode_pieces(encoded_df, tokenizer_file(queries.PIECE_MODEL))
    expected = [
        (n, text, len(text), True) for n, text in (clean | {201: lines[50]}).items()
    ]
    assert (
        sorted(
            collect_tuples(decoded_df.select("doc_id", "text", "n_chars", "round_trip"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.quality_rules, [1, 1, 2, None]),
        (corpus_pipeline.line_dedup, [1, None, 3, 4]),
        (corpus_pipeline.near_dedup, [1, None, 3, 4]),
        (corpus_pipeline.decontamination, [1, 2, None, 3, 4]),
    ],
)
def test_stages_preserve_schema_and_handle_dirty_and_empty_input(
    spark, data_dir, stage, staying
):
    text = " ".join(TextGenerator(17).words(50))
    rows = [(1, text), (1, text), (2, text), (None, text), (3, ""), (4, None)]
    docs = make_docs_with_conflicting_columns(spark, rows)
    result = stage(spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in staying])
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_odd(spark, docs, sf_dir):
        calls.append("keep_odd")
        return docs.where("doc_id % 2 = 1")

    def keep_none(spark, docs, sf_dir):
        calls.append("keep_none")
        if calls.count("keep_none") == 1:
            raise InterruptedError
        return docs.limit(0)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("odd", keep_odd), ("none", keep_none)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "none" / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("PAR1")

    n_odd = (
        queries.read_table(spark, data_dir, "documents").where("doc_id % 2 = 1").count()
    )
    for _ in range(2):
        corpus_pipeline.main([data_dir, str(tmp_path)])
        assert capsys.readouterr().out == f"odd: {n_odd} documents\nnone: 0 documents\n"
    assert calls == ["keep_odd", "keep_none", "keep_none"]
    assert partial_file.exists()

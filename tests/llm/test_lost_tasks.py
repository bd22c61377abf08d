"""Tests that results are unchanged when a task fails after writing its files and is retried."""

import pytest
from pyspark import TaskContext

from offerlens.llm.language_model import KneserNey
from offerlens.llm.pieces import tokenizer_file
from offerlens.llm.queries import BYTE_TOKENIZER
from offerlens.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import TextGenerator, documents


def token_ids(docs, folder):
    write_token_files(docs, str(folder), tokenizer_file(BYTE_TOKENIZER), end_id=2)
    return collect_tuples(read_token_files(docs.sparkSession, str(folder)))


def scores(docs, folder):
    return collect_tuples(KneserNey.fit(docs, str(folder), order=2).score(docs))


@pytest.mark.parametrize(("job", "files"), [(token_ids, "*.s8b"), (scores, "*.hashes")])
def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch, job, files
):
    generator = TextGenerator(18)
    docs = documents(spark, generator.numbered([generator.prose(n) for n in range(60)]))
    expected = job(docs, tmp_path / "calm")
    map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")

        return map_in_arrow(
            df, fail_first_attempt if "file string" in schema else func, schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(job(docs, tmp_path / "troubled"), expected)
    n_baseline_files, n_retry_files = (
        len([*(tmp_path / run).rglob(files)]) for run in ("calm", "troubled")
    )
    assert n_retry_files > n_baseline_files

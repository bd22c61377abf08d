"""Test job outputs, reruns and resume behavior end to end."""

import pytest
from pyspark.sql import functions as F

from offerlens import Campaign, cli
from offerlens.plans import data_job, upserts
from offerlens.queries import (
    cohorts_sql,
    lifecycle_sql,
    preparation,
    preparation_sql,
    streams_sql,
)
from offerlens.sources.stages import read_stage, write_stage
from tests.helpers import assert_same_rows, run_sql


def test_interrupted_job_resumes_from_stored_lifecycle(
    spark, awkward_dir, tmp_path, capsys
):
    data_job.store_lifecycle(Campaign.from_tables(spark, awkward_dir), str(tmp_path))
    (tmp_path / "unified").mkdir()
    (tmp_path / "unified" / "part.parquet").write_text("made up: half a file")
    lifecycle_files = set((tmp_path / "lifecycle").iterdir())

    cli.main(["process", awkward_dir, str(tmp_path), "--resume"])

    assert "total_target" in capsys.readouterr().out
    assert set((tmp_path / "lifecycle").iterdir()) == lifecycle_files
    expected = run_sql(cohorts_sql.TRAINING_TABLE, awkward_dir)
    assert_same_rows(read_stage(spark, tmp_path / "unified"), expected)
    incomplete_sql = f"""FROM ({preparation_sql.CLEAN_EVENTS})
                   WHERE account_id IS NULL OR time_since_test_start IS NULL"""
    incomplete_df = read_stage(spark, tmp_path / data_job.INCOMPLETE_EVENTS_TABLE)
    assert_same_rows(incomplete_df, run_sql(incomplete_sql, awkward_dir))


def test_rerun_overwrites_output_tables(spark, awkward_dir, tmp_path):
    cli.main(
        ["process", awkward_dir, str(tmp_path), "--json", "--train-percent", "100"]
    )
    assert {row.split for row in read_stage(spark, tmp_path / "unified").collect()} == {
        "train"
    }
    table = data_job.process_json_exports(spark, awkward_dir, str(tmp_path))
    assert_same_rows(table, run_sql(cohorts_sql.PROCESS_JSON_EXPORTS, awkward_dir))
    rejected_sql = f"""SELECT line_id, file_name, json_text FROM event_json_lines
                  ANTI JOIN ({preparation_sql.INGEST_EVENTS}) ON transaction_id = line_id"""
    quarantine = read_stage(spark, tmp_path / "quarantine" / "event_lines")
    assert_same_rows(quarantine.drop("reason"), run_sql(rejected_sql, awkward_dir))


def test_resume_requires_and_uses_stored_lifecycle(spark, awkward_dir, tmp_path):
    campaign = Campaign.from_tables(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        data_job.store_training_table(campaign, str(tmp_path))
    write_stage(campaign.lifecycle.limit(0), tmp_path / "lifecycle")
    table = data_job.store_training_table(campaign, str(tmp_path))
    assert {row.is_offer for row in table.collect()} == {False}


def test_incremental_loads_resume_and_are_idempotent(spark, awkward_dir, tmp_path):
    full = Campaign.from_tables(spark, awkward_dir)
    partial = Campaign(
        full.raw_offers, full.raw_profiles, full.log.where(F.col("load_day") < 14)
    )
    table = upserts.lifecycle_table(spark, str(tmp_path))
    assert upserts.upsert_lifecycle(partial, table) == [0, 1]
    assert upserts.upsert_lifecycle(full, table)[0] == 2
    assert upserts.upsert_lifecycle(full, table) == []
    assert_same_rows(table.read(), run_sql(lifecycle_sql.LIFECYCLE_UPSERT, awkward_dir))


def test_partial_load_is_reprocessed_when_new_rows_arrive(spark, awkward_dir, tmp_path):
    full = Campaign.from_tables(spark, awkward_dir)
    partial = Campaign(
        full.raw_offers, full.raw_profiles, full.log.where(F.col("load_day") < 10)
    )
    table = upserts.lifecycle_table(spark, str(tmp_path))
    for campaign in (partial, full):
        assert upserts.upsert_lifecycle(campaign, table, days_per_load=100) == [0]
    lifecycle = table.read().drop("first_load", "last_changed_load")
    assert_same_rows(lifecycle, run_sql(lifecycle_sql.OFFER_LIFECYCLE, awkward_dir))


def test_upsert_includes_late_arriving_rows(spark, awkward_dir, tmp_path, monkeypatch):
    full = Campaign.from_tables(spark, awkward_dir)
    last_day = full.log.agg(F.max("load_day")).first()[0]
    is_late = F.col("load_day").isin(5, 26, last_day) & (F.col("record_id") % 2 == 0)
    partial = Campaign(full.raw_offers, full.raw_profiles, full.log.where(~is_late))
    table = upserts.lifecycle_table(spark, str(tmp_path))

    # Simulate a crash after the events are written but before the merge updates the table.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(table), "merge", lambda *_: 1 / 0)
        upserts.upsert_lifecycle(partial, table, days_per_load=25)
    assert upserts.upsert_lifecycle(partial, table, days_per_load=25) == [0, 1]
    assert upserts.upsert_lifecycle(full, table, days_per_load=25) == [0, 1]
    assert upserts.upsert_lifecycle(full, table, days_per_load=25) == []
    lifecycle = table.read().drop("first_load", "last_changed_load")
    assert_same_rows(lifecycle, run_sql(lifecycle_sql.OFFER_LIFECYCLE, awkward_dir))


def test_cli_stream_command_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    n_rows = run_sql(streams_sql.STREAM_DAILY_TOTALS, awkward_dir).num_rows
    for _ in range(2):
        cli.main(["stream", awkward_dir, str(tmp_path), "--table", "totals"])
        assert f"|{n_rows} " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["stream", awkward_dir, str(tmp_path), "--table", "scores"])


def test_profile_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    table = upserts.profile_table(spark, str(tmp_path))
    table.merge(0, preparation.clean_profiles(spark, awkward_dir))
    export = preparation.ingest_profiles(spark, awkward_dir)
    first, second = (upserts.upsert_profiles(table, export).toArrow() for _ in range(2))
    assert set(first["merge_action"].to_pylist()) == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert set(second["merge_action"].to_pylist()) == {"unchanged"}
    assert_same_rows(
        first.drop_columns("merge_action"), second.drop_columns("merge_action")
    )

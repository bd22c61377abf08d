"""Test ingestion of JSON exports. The malformed lines are synthetic test data."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from offerlens import schema
from offerlens.operators.cleaning import clean_events
from offerlens.plans import ingest
from offerlens.sources import json_files, json_lines
from offerlens.sources.stages import read_stage
from tests.helpers import make_df, collect_tuples

INVALID_JSON_OBJECTS = [
    "",
    "null",
    "5",
    '"{}"',
    '[{"event": "x"}]',
    '{"event": "x"',
    '{"event": "x",}',
    "{'event': 'x'}",
    '{"time_since_test_start": NaN}',
    '{"event": "x"} junk',
    '{"event": "x"}]',
    '{"event": "x"},{"event": "y"}',
    '{"event": "x"},{"_checksum": 0}]',
    '{"event": "x\\q"}',
]


def lines(spark, texts):
    return make_df(
        spark, [(n, "file", text) for n, text in enumerate(texts)], schema.JSON_LINES
    )


def test_parse_events_accepts_only_valid_json_objects(spark):
    parsed = json_lines.parse_events(lines(spark, [*INVALID_JSON_OBJECTS, " {} "]))
    assert [
        row.json_text for row in json_lines.get_rejected_lines(parsed).collect()
    ] == INVALID_JSON_OBJECTS
    assert json_lines.accepted_events(parsed).count() == 1


def test_invalid_field_does_not_affect_other_fields(spark):
    texts = [
        '{"time_since_test_start": "2.5", "event": "a", '
        '"value": {"amount": "nan", "offer id": "X"}}',
        '{"value": "text", "account_id": "\\u00e9", "time_since_test_start": 3, '
        '"more": {"event": 1}}',
        '{"time_since_test_start": 1e999, "value": {"offer id": "", "offer_id": "Y", "reward": 2}}',
    ]
    events = json_lines.accepted_events(json_lines.parse_events(lines(spark, texts)))
    assert collect_tuples(clean_events(events)) == [
        (0, None, "a", None, "X", None, None),
        (1, "é", None, 3.0, None, None, None),
        (2, None, None, None, "", None, 2.0),
    ]


def test_offers_keep_latest_record_and_report_rejection_reasons(spark):
    texts = [
        '[{"id": "X", "duration": 1, "min_value": 5}, {"id": "Y", "duration": 2}]',
        '[{"id": "X", "duration": 3}, {"duration": 9}, {"id": "X", "duration": "long"}]',
        '[{"id": "Y", "duration": 4}, null]',
        '[{"id": "Y", "duration": 5}] junk',
        '{"id": "Y", "duration": 6}',
        "[]",
    ]
    parsed = json_lines.parse_offers(lines(spark, texts))
    offers = json_lines.accepted_offers(parsed).select("id", "duration", "min_value")
    assert sorted(collect_tuples(offers)) == [("X", None, None), ("Y", 2.0, None)]
    assert collect_tuples(json_lines.get_rejected_lines(parsed).drop("file_name")) == [
        (1, '{"duration":9}', json_lines.NO_ID),
        *((n, texts[n], json_lines.NOT_AN_ARRAY) for n in (2, 3, 4)),
    ]


def test_integer_fields_accept_integral_floats(spark):
    ages = {"42.0": 42, "4e1": 40, "42.5": None, '"42"': None, "1e30": None}
    ages[str(2**53 + 1)] = 2**53 + 1
    objects = [
        f'{{"id": "{n}", "age": {age}, "min_value": {age}}}'
        for n, age in enumerate(ages)
    ]
    profiles = json_lines.accepted_profiles(
        json_lines.parse_profiles(lines(spark, objects))
    )
    catalog = lines(spark, [f"[{','.join(objects)}]"])
    offers = json_lines.accepted_offers(json_lines.parse_offers(catalog))
    for df, field in ((profiles, "age"), (offers, "min_value")):
        assert [row[field] for row in df.orderBy("id").collect()] == list(ages.values())


def test_single_line_array_is_exploded_across_partitions(spark, tmp_path):
    (tmp_path / "events.json").write_text(
        json.dumps([{"event": n} for n in range(100)])
    )
    lines_df = json_files.read_lines(spark, f"{tmp_path}/*").drop("file_name")
    assert sorted(collect_tuples(lines_df)) == [
        (n + 1, f'{{"event":{n}}}') for n in range(100)
    ]
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    texts = [f'{{"event": "{number}"}}' if number % 7 else "" for number in range(300)]
    (tmp_path / "a.json").write_text("\n".join(texts[:200]) + "\n")
    (tmp_path / "b.json.gz").write_bytes(gzip.compress("\n".join(texts[200:]).encode()))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for session in (spark, small_split_session):
        lines_df = json_files.read_lines(session, f"{tmp_path}/*").drop("file_name")
        assert sorted(collect_tuples(lines_df)) == list(enumerate(texts, start=1))


def test_ingests_campaign_from_plain_json_files(spark, tmp_path):
    events = [
        {
            "account_id": "A",
            "event": event_type,
            schema.TIME: 0,
            "value": {"offer id": "X"},
        }
        for event_type in (schema.RECEIVED, schema.VIEWED)
    ]
    (tmp_path / "offers.json").write_text(
        json.dumps([{"id": "X", "duration": 7}], indent=2)
    )
    (tmp_path / "profile.json").write_text(
        '{"id": "A", "registered_on": "20170212"}\n{"id": \n'
    )
    (tmp_path / "transactions.json").write_text(json.dumps(events))
    campaign = ingest.ingest_campaign(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_tuples(campaign.lifecycle) == [
        ("A", 1, "X", 0, 7, 2, 0, None, None, 0)
    ]
    assert collect_tuples(campaign.profiles) == [("A", None, None, None, 688)]
    quarantine = read_stage(spark, f"{tmp_path}/out/quarantine/profile_lines")
    assert collect_tuples(quarantine) == [
        (2, "profile.json", '{"id": ', json_lines.NOT_AN_OBJECT)
    ]


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="offers"):
        ingest.OFFERS.lines(spark, str(tmp_path))

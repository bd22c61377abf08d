"""Run the campaign jobs from the command line."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlens.experiment import Experiment
from offerlens.modeling.trainer import SpendTrainer
from offerlens.plans import data_job, ingest, report_pack, study, upserts, wave_job
from offerlens.plans.campaign import Campaign
from offerlens.reports.funnels import lifecycle_funnel
from offerlens.reports.selection import summarize_splits
from offerlens.schema import CUSTOMER_FEATURES, FEATURES
from offerlens.session import start_session
from offerlens.sources import tables
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.job import StreamJob
from offerlens.streaming.lifecycle import LiveLabels, LiveLifecycle
from offerlens.streaming.scoring import ReceiptScoring
from offerlens.streaming.totals import AccountActivity, DailyTotals

_ANY_INPUT_HELP = "folder with the typed tables or the JSON exports"
_TYPED_INPUT_HELP = "folder with the typed tables"
_TRAINING_TABLE_HELP = "the stored training table"
_STREAMS = ("events", "totals", "activity", "lifecycle", "labels", "scores")


def _build_experiment(args: Namespace) -> Experiment:
    return Experiment(
        **{field.name: getattr(args, field.name) for field in fields(Experiment)}
    )


def _load_campaign(spark: SparkSession, args: Namespace) -> Campaign:
    if tables.CAMPAIGN_LOG.exists(spark, args.data) and not args.json:
        return Campaign.from_tables(spark, args.data, _build_experiment(args))
    return ingest.ingest_campaign(
        spark, args.data, args.output, _build_experiment(args)
    )


def _run_process(spark: SparkSession, args: Namespace) -> DataFrame:
    step = data_job.store_training_table if args.resume else data_job.process
    return summarize_splits(step(_load_campaign(spark, args), args.output))


def _run_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    return report_pack.store_reports(_load_campaign(spark, args), args.output)


def _run_waves(spark: SparkSession, args: Namespace) -> DataFrame:
    campaign = Campaign.from_tables(spark, args.data, _build_experiment(args))
    assignments = tables.WAVE_ASSIGNMENTS.read(spark, args.data)
    outcomes = wave_job.store_wave_outcomes(campaign, assignments, args.output)
    return outcomes.groupBy("wave", "is_offer").avg("spend", "prior_spend")


def _run_fit(spark: SparkSession, args: Namespace) -> DataFrame:
    features = CUSTOMER_FEATURES if args.customer_only else args.features
    trainer = SpendTrainer(
        spark,
        args.data,
        features,
        target=args.target,
        categorical_features=args.categories,
    )
    trainer.fit(**args.settings).save(args.output)
    return trainer.evaluate()


def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    return study.run_study(spark, args.data, args.output, args.trials)["metrics"]


def _run_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    table = upserts.lifecycle_table(spark, args.output)
    upserts.upsert_lifecycle(
        Campaign.from_tables(spark, args.data), table, args.days_per_load
    )
    return lifecycle_funnel(table.read())


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    campaign = Campaign.from_tables(spark, args.data, _build_experiment(args))
    match args.table:
        case "events":
            return EventIngest(spark, args.output)
        case "totals":
            return DailyTotals(spark, args.output)
        case "activity":
            return AccountActivity(spark, args.output)
        case "lifecycle":
            return LiveLifecycle(spark, args.output, campaign.catalog)
        case "labels":
            return LiveLabels(spark, args.output, campaign.catalog, campaign.experiment)
    return ReceiptScoring(
        spark, args.output, args.model, campaign.catalog, campaign.profiles
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job = _build_stream_job(spark, args)
    source = tables.EVENT_LINES if args.table == "events" else tables.CAMPAIGN_LOG
    stream_df = source.stream(spark, args.data, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream_df, **trigger).awaitTermination()
    return job.table.read().selectExpr("count(*) AS n_rows")


def _add_experiment_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules of the experiment")
    for field in fields(Experiment):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=date.fromisoformat if field.type is date else field.type,
            default=field.default,
            help="default %(default)s",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="offerlens", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_job(
        name: str, handler: Callable, description: str, data_help: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("data", help=data_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    process = add_job(
        "process",
        _run_process,
        "build the lifecycle and training tables",
        _ANY_INPUT_HELP,
    )
    process.add_argument(
        "--resume", action="store_true", help="start from the stored lifecycle"
    )
    reports = add_job(
        "reports",
        _run_reports,
        "store the quality and campaign reports",
        _ANY_INPUT_HELP,
    )
    for subparser in (process, reports):
        subparser.add_argument(
            "--json", action="store_true", help="prefer the exports to typed tables"
        )
        _add_experiment_args(subparser)

    _add_experiment_args(
        add_job(
            "waves",
            _run_waves,
            "store the outcomes of the random waves",
            _TYPED_INPUT_HELP,
        )
    )

    fit = add_job(
        "fit",
        _run_fit,
        "fit the spend model and store it in a new folder",
        _TRAINING_TABLE_HELP,
    )
    fit.add_argument(
        "--settings", type=json.loads, default={}, help='as {"n_estimators": 50}'
    )
    fit.add_argument(
        "--customer-only", action="store_true", help="leave out the offer features"
    )
    fit.add_argument("--target", default="target", help="the column to predict")
    fit.add_argument(
        "--features", nargs="+", default=FEATURES, help="the columns to learn from"
    )
    fit.add_argument(
        "--categories", nargs="*", help="the unordered features (default: all text)"
    )

    study_parser = add_job(
        "study", _run_study, "fit, tune and explain spend models", _TRAINING_TABLE_HELP
    )
    study_parser.add_argument(
        "--trials", type=int, default=30, help="settings to try (default 30)"
    )

    upsert = add_job(
        "upsert",
        _run_upsert,
        "apply new loads to a stored lifecycle",
        _TYPED_INPUT_HELP,
    )
    upsert.add_argument(
        "--days-per-load", type=int, default=7, help="span of a load (default 7)"
    )

    stream = add_job(
        "stream", _run_stream, "keep a table current as files arrive", _TYPED_INPUT_HELP
    )
    stream.add_argument(
        "--table", required=True, choices=_STREAMS, help="the table to keep"
    )
    stream.add_argument(
        "--every", help='time between batches, as "5 minutes" (default: run once)'
    )
    stream.add_argument("--files-per-batch", type=int, help="most files in one batch")
    stream.add_argument("--model", help="the stored model, for scores")
    _add_experiment_args(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print a summary of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_stream and args.table == "scores" and not args.model:
        parser.error("--table scores needs --model")
    summary = args.run(start_session(), args)
    summary.orderBy(*summary.columns).show(truncate=False)

"""Incremental upserts into the lifecycle and profile tables."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schema
from offerlens.functions.shaping import constant_rows
from offerlens.operators import matching
from offerlens.operators.catalog import Catalog
from offerlens.operators.cleaning import clean_events
from offerlens.operators.lifecycle import build_lifecycle_from_timeline
from offerlens.operators.skew import HotKeys
from offerlens.plans.campaign import Campaign
from offerlens.plans.history import History
from offerlens.sources import filesystem
from offerlens.sources.incremental import AppendTable, KeyedTable
from offerlens.sources.scratch import Workspace


def lifecycle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the lifecycle table, with the loads that inserted and last updated each receipt."""
    table_schema = f"{schema.LIFECYCLE}, first_load int, last_changed_load int"
    return KeyedTable(spark, path, table_schema, ("transaction_id",))


def upsert_lifecycle(
    campaign: Campaign, table: KeyedTable, days_per_load: int = 7
) -> list[int]:
    """Upsert the loads that contain unprocessed rows, in order, and return their IDs.

    A load spans ``days_per_load`` values of ``load_day``. A ledger stored with the table records
    each day's row count at processing time, so a day that receives late data is reprocessed
    regardless of its age. Events are deduplicated against the history, which also makes the job
    safe to restart after a failure between any two writes.
    """
    spark, day_col = table.spark, F.col("load_day")
    ledger = AppendTable(
        spark, filesystem.join(table.path, "ledger"), "load_day int, n bigint"
    )
    history_schema = f"{matching.TIMELINE_SCHEMA}, load int, step bigint"
    history = History(spark, filesystem.join(table.path, "history"), history_schema)
    processed_counts = dict(ledger.read().groupBy(day_col).max("n").collect())
    source_counts = campaign.log.groupBy(day_col).count().collect()
    pending_days = sorted(
        (day, n) for day, n in source_counts if n > processed_counts.get(day, 0)
    )

    # Loads run in ascending order, so only a previous run can have written the same load's events.
    prior_events = history.table.read()
    applied_loads = []
    for load_id, day_counts in groupby(
        pending_days, lambda day_count: day_count[0] // days_per_load
    ):
        day_counts = dict(day_counts)
        _merge_pending_changes(table, history, campaign.catalog)
        batch_id = table.next_batch()
        events = clean_events(campaign.log.where(day_col.isin(*day_counts)))
        existing = prior_events.where(F.col("load") == load_id)
        timeline = matching.build_offer_timeline(events, campaign.catalog)
        new_events = (
            timeline
            if existing.isEmpty()
            else timeline.join(existing, "transaction_id", "anti")
        )
        history.append(
            batch_id,
            new_events.withColumns({"load": F.lit(load_id), "step": F.lit(batch_id)}),
        )
        _merge_pending_changes(table, history, campaign.catalog, load_id)
        entries = ({"load_day": day, "n": n} for day, n in day_counts.items())
        ledger.append(batch_id, constant_rows(spark, entries))
        for output_table in (table, history.table, ledger):
            output_table.clean_up()
        applied_loads.append(load_id)
    return applied_loads


def _merge_pending_changes(
    table: KeyedTable, history: History, catalog: Catalog, load_id: int | None = None
) -> None:
    """Merge the rows inserted or updated by the latest history batch, unless already merged.

    The pre-batch state is recomputed from the same events, so the target table is not read. For
    non-skewed accounts, both states are computed in one task and compared without a shuffle.
    If ``load_id`` is omitted, as during recovery, it is read from the batch's events.
    """
    batch_id = history.table.last_batch()
    if batch_id == table.last_batch():
        return
    is_new = F.col("step") == batch_id
    extra_cols = ("load", "is_affected")

    def compute_changes(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        after, before = (
            build_lifecycle_from_timeline(
                matching.select_timeline_columns(df, *extra_cols),
                catalog,
                hot_keys,
                *extra_cols,
            )
            for df in (events, events.where(~is_new))
        )
        return after.exceptAll(before)

    with Workspace(table.spark, "load") as workspace:
        events = matching.select_timeline_columns(
            history.with_context(workspace), "step", *extra_cols
        )
        changes = HotKeys.find(events, "account_id").apart(
            compute_changes, events, workspace.store
        )
        current_load = (
            events.where(is_new).select(F.max("load")).scalar()
            if load_id is None
            else F.lit(load_id)
        )
        audit_cols = {"first_load": F.col("load"), "last_changed_load": current_load}
        table.merge(
            batch_id,
            changes.where("is_affected").withColumns(audit_cols).drop(*extra_cols),
        )


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the customer dimension table, keyed by ``account_id``."""
    return KeyedTable(spark, path, schema.PROFILES, ("account_id",))


def upsert_profiles(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert cleaned profiles in a single batch, overwriting matched rows in full (SCD Type 1).

    Returns:
        The merged table, with each account's ``merge_action``: inserted, updated or unchanged.
    """
    attributes = F.struct(*schema.PROFILE_ATTRIBUTES)
    before = table.read().select("account_id", attributes.alias("before"))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(attributes == F.col("before"), "unchanged")
        .otherwise("updated")
    )

    def add_merge_action(profiles: DataFrame) -> DataFrame:
        joined = profiles.join(before, "account_id", "left")
        return joined.select(*profiles.columns, action.alias("merge_action"))

    changes = add_merge_action(incoming).where(F.col("merge_action") != "unchanged")
    table.merge(table.next_batch(), changes)
    return add_merge_action(table.read())

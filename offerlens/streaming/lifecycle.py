"""Streaming offer matches and labels, recomputed when late events arrive.

A late receipt can change which views match other receipts, so earlier events must be retained. They
are stored in a table rather than in per-key state, which would load a hot account's entire history
into one task. Each micro-batch reruns the batch operators on only the rows it may have affected.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schema
from offerlens.experiment import Experiment
from offerlens.operators import cohorts, matching
from offerlens.operators.catalog import Catalog
from offerlens.operators.cleaning import clean_events, has_account_and_time
from offerlens.operators.lifecycle import (
    add_next_view_gap,
    build_lifecycle_from_timeline,
)
from offerlens.operators.skew import HotKeys
from offerlens.sources.scratch import Workspace
from offerlens.streaming.job import StreamJob


class LiveLifecycle(StreamJob):
    """Maintains one row per receipt in ``table``, with its matched view and completion."""

    def __init__(self, spark: SparkSession, output_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, output_dir)
        self.catalog = catalog
        self.history = self._history(matching.TIMELINE_SCHEMA)
        self.table = self._keyed_table("lifecycle", schema.MATCHES, "transaction_id")

    def prepare(self, source: DataFrame) -> DataFrame:
        return matching.filter_offer_events(clean_events(source))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rematch the receipts that had not expired before their offer's earliest new event.

        A receipt's match depends only on events that occur while it is open, so older history can
        be ignored regardless of its size.
        """
        self.history.append(
            batch_id, matching.build_offer_timeline(batch_df, self.catalog)
        )
        with Workspace(self.spark, "batch") as workspace:
            affected = self.history.still_open(["account_id", "offer_id"], workspace)
            hot_keys = HotKeys.find(affected, "account_id")
            self.table.merge(
                batch_id,
                matching.match_responses(
                    matching.select_timeline_columns(affected), hot_keys
                ),
            )


class LiveLabels(StreamJob):
    """Maintains the labelled cohort rows in ``table``, deleting those that no longer qualify."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        catalog: Catalog,
        experiment: Experiment = Experiment(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.catalog = catalog
        self.experiment = experiment
        self.history = self._history(f"{schema.EVENTS}, time double, duration double")
        self.table = self._keyed_table("labels", schema.LABELS, "transaction_id")

    def prepare(self, source: DataFrame) -> DataFrame:
        return clean_events(source).where(has_account_and_time())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Relabel the rows whose quiet gap or spend window may be affected by the new events."""
        new_events = self.catalog.join(batch_df, ["duration"], "left").withColumn(
            "time", F.col(schema.TIME)
        )
        self.history.append(batch_id, new_events)
        is_receipt = F.col("event").eqNullSafe(schema.RECEIVED)
        is_control_candidate = _needs_full_recompute() & (
            F.col("time") < self.experiment.control_cutoff
        )
        with Workspace(self.spark, "batch") as workspace:
            events = self.history.with_context(workspace, self._reach).drop("duration")
            rows_to_replace = events.where(
                is_receipt & F.col("is_affected") | ~is_receipt & is_control_candidate
            )
            labels = HotKeys.find(events, "account_id").apart(
                self._labels, events, workspace.store
            )
            self.table.replace(batch_id, rows_to_replace, labels)

    def _labels(self, events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Label the affected cohort rows, keeping those with a purchase in their spend window."""
        experiment = self.experiment
        timeline = matching.build_offer_timeline(events, self.catalog, "is_affected")
        lifecycle = build_lifecycle_from_timeline(
            timeline, self.catalog, hot_keys, "is_affected"
        )
        with_gaps = add_next_view_gap(lifecycle, hot_keys, experiment)
        treated = cohorts.build_treated_cohort(
            with_gaps.where("is_affected"), experiment
        )
        controls = cohorts.build_control_cohort(
            events.where(_needs_full_recompute()), hot_keys, experiment
        )
        labelled = cohorts.label(
            treated.unionByName(controls), events, hot_keys, experiment
        )
        return labelled.where(F.col("n_purchases") > 0)

    def _reach(self, earliest_new_time: Column) -> Column:
        """Return the event time from which an account's labels must be recomputed.

        An early event can change the control rows, so it invalidates the account's entire history.
        A later event does not affect offers that ended before it by more than both the quiet gap
        and the spend window. The extra day guards against rounding errors.
        """
        experiment = self.experiment
        is_early = earliest_new_time <= max(
            experiment.control_cutoff, experiment.spend_window
        )
        lookback_days = max(experiment.quiet_gap, experiment.spend_window) + 1
        return F.when(is_early, -math.inf).otherwise(
            F.least(earliest_new_time, F.lit(experiment.horizon)) - lookback_days
        )


def _needs_full_recompute() -> Column:
    return F.col("affected_from") == -math.inf

"""Campaign input tables and the DataFrames derived from them."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.experiment import Experiment
from offerlens.operators import cleaning, cohorts, matching
from offerlens.operators.catalog import Catalog
from offerlens.operators.lifecycle import add_next_view_gap, build_lifecycle
from offerlens.operators.skew import HotKeys
from offerlens.schema import COHORT_COLUMNS, TIME
from offerlens.session import run_concurrently
from offerlens.sources import tables

# A DataFrame, or a callable that loads one lazily.
Source = DataFrame | Callable[[], DataFrame]


class Campaign:
    """A campaign's raw offers, profiles and event log, plus the tables derived from them.

    Properties are evaluated lazily and cached, so catalog validation and hot key detection run
    once for all tables. To resume from a persisted lifecycle, assign it:
    ``campaign.lifecycle = read_stage(spark, path)``.
    """

    def __init__(
        self,
        raw_offers: Source,
        raw_profiles: Source,
        log: Source,
        experiment: Experiment = Experiment(),
    ) -> None:
        self._raw_offers = raw_offers
        self._raw_profiles = raw_profiles
        self._log = log
        self.experiment = experiment

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, experiment: Experiment = Experiment()
    ) -> "Campaign":
        """Create a campaign from the typed tables in ``data_dir``. Unused tables may be absent."""
        inputs = (tables.OFFER_CATALOG, tables.ACCOUNT_PROFILES, tables.CAMPAIGN_LOG)
        return cls(
            *(partial(table.read, spark, data_dir) for table in inputs), experiment
        )

    @cached_property
    def raw_offers(self) -> DataFrame:
        """The raw offer catalog."""
        return _resolve_source(self._raw_offers)

    @cached_property
    def raw_profiles(self) -> DataFrame:
        """The raw account profiles."""
        return _resolve_source(self._raw_profiles)

    @cached_property
    def log(self) -> DataFrame:
        """The raw event log. Files are listed once, so all derived tables share one snapshot."""
        return _resolve_source(self._log)

    @cached_property
    def offers(self) -> DataFrame:
        """Cleaned offers, one row per offer."""
        return cleaning.clean_offers(self.raw_offers)

    @cached_property
    def profiles(self) -> DataFrame:
        """Cleaned profiles, one row per account with a profile."""
        return cleaning.clean_profiles(self.raw_profiles, self.experiment)

    @cached_property
    def events(self) -> DataFrame:
        """Cleaned events, one row per event."""
        return cleaning.clean_events(self.log)

    @cached_property
    def early_events(self) -> DataFrame:
        """Events before the control cutoff, filtered ahead of cleaning for predicate pushdown."""
        return cleaning.clean_events(
            self.log.where(F.col(TIME) < self.experiment.control_cutoff)
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The offer catalog, validated for use in joins."""
        return Catalog.check(self.offers)

    @cached_property
    def hot_accounts(self) -> HotKeys:
        """Skewed account keys with too many events for a single task."""
        return HotKeys.find(
            self.log.where(F.col("account_id").isNotNull()), "account_id"
        )

    @cached_property
    def timeline(self) -> DataFrame:
        """The receipt, view and completion events used for matching."""
        return matching.build_offer_timeline(self.events, self.catalog)

    @cached_property
    def matches(self) -> DataFrame:
        """The lifecycle without overlap counts, which is cheaper to compute."""
        self._size_up()
        return matching.match_responses(self.timeline, self.hot_accounts)

    @cached_property
    def lifecycle(self) -> DataFrame:
        """One row per receipt, with its view, completion, expiry and overlap count."""
        self._size_up()
        return build_lifecycle(self.events, self.catalog, self.hot_accounts)

    def gaps(self) -> DataFrame:
        """Return the lifecycle with the gap between each offer's end and the next view."""
        return add_next_view_gap(self.lifecycle, self.hot_accounts, self.experiment)

    def treated(self) -> DataFrame:
        """Return the treated cohort: receipts whose effect can be measured."""
        return cohorts.build_treated_cohort(self.gaps(), self.experiment)

    def controls(self) -> DataFrame:
        """Return the control cohort: early events of accounts not yet exposed to an offer."""
        return cohorts.build_control_cohort(
            self.early_events, self.hot_accounts, self.experiment
        )

    def cohort(self) -> DataFrame:
        """Union the treated and control cohorts. An account can appear in both."""
        return self.treated().unionByName(self.controls())

    def labels(self) -> DataFrame:
        """Return cohort rows with a purchase in their outcome window, with spend as ``target``."""
        return self._buyers(self.cohort()).select(*COHORT_COLUMNS, "target")

    def training_table(self, *, controls: bool = True) -> DataFrame:
        """Return labels, features and the split for modeling spend conditional on a purchase."""
        buyers = self._buyers(self.cohort() if controls else self.treated())
        return self.with_features(buyers).select(*cohorts.TRAINING_COLUMNS)

    def training_table_with_zeros(self) -> DataFrame:
        """Return a training table with non-buyers labelled 0 and one control row per account."""
        cohort = self.treated().unionByName(
            cohorts.keep_first_per_account(self.controls())
        )
        labelled = self._labelled(cohort).withColumn("target", F.zeroifnull("target"))
        return self.with_features(labelled).select(
            *cohorts.TRAINING_COLUMNS, "n_purchases"
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add customer and offer features and the split. Requires account and offer ID columns."""
        enriched = cohorts.add_features(
            df, self.profiles, self.catalog, self.hot_accounts
        )
        return cohorts.add_split(enriched, self.experiment)

    def _size_up(self) -> None:
        """Run catalog validation and hot key detection concurrently before matching."""
        run_concurrently(
            self.log.sparkSession, partial(getattr, self), ["catalog", "hot_accounts"]
        )

    def _buyers(self, cohort: DataFrame) -> DataFrame:
        return self._labelled(cohort).where(F.col("n_purchases") > 0)

    def _labelled(self, cohort: DataFrame) -> DataFrame:
        return cohorts.label(cohort, self.events, self.hot_accounts, self.experiment)


def _resolve_source(source: Source) -> DataFrame:
    return source() if callable(source) else source

"""Predict spend for each offer as it is received."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.modeling.model import Model
from offerlens.operators.catalog import Catalog
from offerlens.operators.cleaning import clean_events
from offerlens.operators.matching import receipts
from offerlens.operators.skew import HotKeys, join_dimension
from offerlens.schema import OFFER_ATTRIBUTES, TIME
from offerlens.sources.scratch import Workspace, store
from offerlens.streaming.job import StreamJob

_N_BUCKETS = 4096
_BUCKET = "_bucket"


class ProfileStore:
    """Stores profiles sorted by hash bucket so that lookups benefit from Parquet data skipping."""

    def __init__(self, profiles: DataFrame) -> None:
        self._rows = store(
            profiles.withColumn(_BUCKET, _bucket()).orderBy(_BUCKET), "profiles"
        )

    def of(self, events: DataFrame) -> DataFrame:
        """Look up the profiles of the accounts in ``events``, reading only their buckets.

        ``events`` should already be materialized.
        """
        bucket_ids = ", ".join(
            str(bucket_id)
            for (bucket_id,) in events.select(_bucket()).distinct().collect()
        )
        candidates = self._rows.where(f"{_BUCKET} IN ({bucket_ids or 'NULL'})").drop(
            _BUCKET
        )
        accounts = events.groupBy("account_id").count()
        return (
            join_dimension(candidates, accounts, ["account_id"])
            .dropna(subset="count")
            .drop("count")
        )


class ReceiptScoring(StreamJob):
    """Scores each receipt of a known offer with a saved model and appends the result to ``table``.

    Profiles are materialized in a :class:`ProfileStore` once at job startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_path: str,
        catalog: Catalog,
        profiles: DataFrame,
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = Model.load(model_path)
        self.catalog = catalog
        self.profiles = ProfileStore(profiles)
        self.table = self._append_table(
            "scores",
            "transaction_id bigint, account_id string, offer_id string, received_at double, "
            "prediction double",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return receipts(clean_events(source)).withColumn(TIME, F.col("received_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark, "batch") as workspace:
            batch_receipts = workspace.store(batch_df)
            batch_profiles = self.profiles.of(batch_receipts)
            with_profiles = HotKeys.find(batch_receipts, "account_id").join(
                batch_receipts, batch_profiles, "left"
            )
            features = self.catalog.join(with_profiles, OFFER_ATTRIBUTES, "inner")
            self.table.append(batch_id, self.model.score(features))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(_N_BUCKETS)).cast("int")

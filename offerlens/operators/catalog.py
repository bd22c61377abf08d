"""The offer dimension, validated once so that downstream joins are safe."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import HotKeys, fits_broadcast, estimate_row_bytes


@dataclass(frozen=True)
class Catalog:
    """Cleaned offers with one row per id, plus metadata collected during validation."""

    offers: DataFrame
    is_small: bool
    has_negative_duration: bool

    @classmethod
    def check(cls, offers: DataFrame) -> "Catalog":
        """Build a catalog, checking id uniqueness, broadcast size and negative durations.

        Raises:
            ValueError: An offer id is duplicated. Joins would duplicate that offer's receipts and
                give them multiple expiry times.
        """
        stats_per_id = offers.groupBy("offer_id").agg(
            F.count("*").alias("n"),
            F.sum(estimate_row_bytes(offers)).alias("n_bytes"),
            F.min("duration").alias("duration"),
        )
        duplicate_id, n_bytes, min_duration = stats_per_id.agg(
            F.min(F.when(F.col("n") > 1, F.col("offer_id"))),
            F.sum("n_bytes"),
            F.min("duration"),
        ).first()
        if duplicate_id is not None:
            raise ValueError(
                f"the catalog lists the offer id {duplicate_id!r} more than once"
            )
        return cls(
            offers,
            fits_broadcast(offers.sparkSession, n_bytes),
            (min_duration or 0) < 0,
        )

    def join(self, df: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        """Join offer columns onto ``df``. Broadcast a small catalog, otherwise salt hot keys."""
        offers = self.offers.select("offer_id", *columns)
        if self.is_small:
            return df.join(F.broadcast(offers), "offer_id", how)
        return HotKeys.find(df, "offer_id").join(df, offers, how)

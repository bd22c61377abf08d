"""Split oversized candidate groups by their rarest shingles without losing any similar pairs.

Templates and shared passages produce large groups of documents that overlap but fall below the
similarity threshold. Comparing them pairwise is quadratic, so this module uses prefix filtering.
Each document's shingles are ranked by descending frequency. Two documents that share k shingles
must share one with rank k or higher in both (Chaudhuri et al., 2006), so only documents that share
such a shingle stay grouped, and a document without one cannot match. The cost scales with the
number of shingles rather than the number of pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.arrays import from_binary_array, parent_indices
from offerlens.llm.components import connected_components
from offerlens.llm.tasks import Columns, map_batches
from offerlens.operators.skew import join_dimension
from offerlens.sources.scratch import Workspace

_SHINGLE_BYTES = 8


def split_oversized_groups(
    shingle_sets: DataFrame,
    threshold: Fraction,
    max_group_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Split groups larger than ``max_group_size``, keeping similar documents together.

    ``shingle_sets`` must be materialized and contain ``doc_id``, ``payload`` (distinct shingle
    hashes) and ``group`` (the id of one group member). Members that cannot match are dropped,
    although their ids may still be used as new group ids. Adds ``typicality``, which is highest
    for the documents that overlap most with the rest of their oversized group.
    """
    size = (F.octet_length("payload") / _SHINGLE_BYTES).cast("bigint")
    group_stats = shingle_sets.groupBy("group").agg(
        F.count("*").alias("n"), F.min(size).alias("smallest")
    )
    oversized_groups = workspace.store(
        group_stats.where(F.col("n") > max_group_size).drop("n")
    )
    if oversized_groups.isEmpty():
        return shingle_sets.withColumn("typicality", F.lit(0.0))
    joined = join_dimension(shingle_sets, oversized_groups, ["group"])
    to_split = joined.where(F.col("smallest").isNotNull())
    overlap = _min_overlap(size, F.col("smallest"), threshold).alias("overlap")
    candidates = _find_overlap_candidates(
        to_split.select("doc_id", overlap, "payload"), workspace
    )
    edges = candidates.select(
        F.col("doc_id").alias("a"), F.explode("partners").alias("b")
    )
    assignments = candidates.join(
        connected_components(edges, workspace), "doc_id", "left"
    ).select(
        "doc_id", F.coalesce("component_id", "doc_id").alias("group"), "typicality"
    )
    regrouped = corpus.join_on_doc_id(
        to_split.select("doc_id", "payload"), workspace.store(assignments), "inner"
    )
    unchanged = joined.where(F.col("smallest").isNull()).withColumn(
        "typicality", F.lit(0.0)
    )
    return unchanged.drop("smallest").unionByName(regrouped)


def _min_overlap(size: Column, min_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap needed to match a set of at least ``min_size`` shingles."""

    def ceil_div(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))

    numerator, denominator = threshold.as_integer_ratio()
    return F.greatest(
        ceil_div(size * numerator, denominator),
        ceil_div((size + min_size) * numerator, numerator + denominator),
    )


def _find_overlap_candidates(
    shingle_sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the documents with a shared shingle of rank ``overlap`` or higher.

    ``partners`` holds the lowest ``doc_id`` containing each such shingle.
    """
    shingles = map_batches(
        shingle_sets, _explode_shingles, "doc_id bigint, overlap bigint, shingle bigint"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    shared = join_dimension(
        shingles, workspace.store(shingle_stats.where(F.col("n") > 1)), ["shingle"]
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("n"), "shingle")
    )
    documents = (
        shared.dropna(subset="n")
        .withColumn("partner", F.when(rank >= F.col("overlap"), F.col("first")))
        .groupBy("doc_id")
        .agg(
            F.collect_set("partner").alias("partners"),
            (F.sum("n") / F.min("overlap")).alias("typicality"),
        )
    )
    return workspace.store(documents.where(F.size("partners") > 0))


def _explode_shingles(batch: pa.RecordBatch) -> Columns:
    shingles, offsets = from_binary_array(batch["payload"], np.int64)
    row_indices = parent_indices(offsets)
    return (
        batch["doc_id"].take(row_indices),
        batch["overlap"].take(row_indices),
        shingles,
    )

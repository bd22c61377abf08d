"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import corpus
from offerlens.llm.positional_index import PositionalIndex
from offerlens.sources import filesystem
from offerlens.sources.scratch import make_scratch_path, store


def contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with a benchmark of ``item_id`` and ``text``.

    Searches for every ``window``-word n-gram of each item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the matching
    ``item_ids`` as sorted strings, and ``contaminated``, which is true when ``n_hit`` is positive
    and at least ``min_percent`` percent of ``n_words``.

    Items without words never match, and duplicate items count once. Items with a null id
    contribute to ``n_hit`` but are omitted from ``item_ids``.
    """
    phrases = benchmark.select(F.col("item_id").alias("phrase_id"), "text")
    preceding_matches = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest("start", F.max("end").over(preceding_matches))
    hits = (
        index.search(phrases, window, slop)
        .withColumn("n_new", F.greatest(F.col("end") - uncovered_start, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("n_new").alias("n_hit"), F.collect_set("phrase_id").alias("item_ids")
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.sort_array(F.coalesce("item_ids", F.array().cast("array<string>"))).alias(
                "item_ids"
            ),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run :func:`contamination` on a temporary index that is deleted afterwards.

    Null text has no words and is never contaminated. Rows are deduplicated by id, keeping the
    longest text. Rows with a null id are excluded, and other columns are ignored.
    """
    spark = docs.sparkSession
    index_path = make_scratch_path(spark, "index")
    try:
        results = contamination(
            PositionalIndex.build(docs, index_path), benchmark, **options
        )
        return store(results, "contamination")
    finally:
        filesystem.remove(spark, index_path)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Deduplicate by id and drop contaminated documents. Rows with a null id are kept."""
    docs = corpus.deduplicate_by_id(docs)
    contaminated_ids = (
        find_contaminated(docs, benchmark, **options)
        .where("contaminated")
        .select("doc_id")
    )
    return corpus.join_on_doc_id(docs, contaminated_ids, "left_anti")

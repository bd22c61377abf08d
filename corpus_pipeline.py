"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns. Empty
input produces empty output, and null text is treated as an empty string.
"""

import argparse
import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import quality
from offerlens.llm.decontamination import drop_contaminated
from offerlens.llm.line_dedup import drop_similar_lines
from offerlens.llm.near_dedup import drop_near_duplicates
from offerlens.llm.pieces import encode_pieces, tokenizer_file
from offerlens.llm.queries import PIECE_MODEL, read_table
from offerlens.session import start_session
from offerlens.sources import filesystem
from offerlens.sources.scratch import make_scratch_path
from offerlens.sources.stages import SUCCESS_MARKER, read_stage, write_stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the fixed and learned quality rules. Drops empty texts but does not deduplicate."""
    return quality.filter_by_quality(
        docs, quality.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Rows are deduplicated by id, and rows with a
    null id pass through unchanged.
    """
    deduped_docs = drop_similar_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates, choosing the smallest id.

    Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Rows are deduplicated by id. Rows with a null id or no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``; ``round_trip`` flags whether they decode to it."""
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in a new shared scratch directory and return the final output."""
    *_, encoded = run_stages(spark, sf_dir, make_scratch_path(spark, "corpus")).values()
    return encoded


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run the stages in order, materialize each under ``folder``, and return the outputs by name.

    A rerun on the same directory skips completed stages, so new input needs a new directory.
    Each stage attempt writes to its own subdirectory, which is never deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        markers = filesystem.glob_paths(
            spark, filesystem.join(folder, name, "*", SUCCESS_MARKER)
        )
        if markers:
            docs = read_stage(spark, posixpath.dirname(markers[0]))
        else:
            attempt_path = filesystem.join(folder, name, uuid4().hex)
            docs = write_stage(stage(spark, docs, sf_dir), attempt_path, replace=False)
        results[name] = docs
    return results


def main(arguments: list[str] | None = None) -> None:
    """Turn raw documents into token ids, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder for every stage; name it again to resume a run"
    )
    args = parser.parse_args(arguments)
    for name, docs in run_stages(start_session(), args.data, args.output).items():
        print(f"{name}: {docs.count()} documents")


if __name__ == "__main__":
    main()

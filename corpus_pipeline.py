"""Pipeline that converts raw documents into training sequences.

The stages remove toxic documents, repeated lines, near duplicates and benchmark contamination, then pack the rest.
Each stage takes the session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, regardless of column names.

Null text is treated as empty. Duplicate rows are kept or dropped together, rows with a null id are only checked for
toxicity, and every stage accepts an empty DataFrame.

``run`` returns the packing plan. ``publish_corpus``, or ``python corpus_pipeline.py --data DIR --output DIR``, writes
the cleaned documents and the training sequences.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epiframe.llm.decontamination import drop_contaminated, find_contamination
from epiframe.llm.line_dedup import drop_repeated_lines
from epiframe.llm.near_duplicates import drop_near_duplicates
from epiframe.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    read_table,
    train_toxicity_model,
    build_training_sequences,
)
from epiframe.llm.stages import StageResult, run_stages
from epiframe.llm.toxicity import drop_toxic
from epiframe.session import build_session
from epiframe.sources.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, drop documents left blank as a result, and recompute ``n_chars`` if present."""
    deduped_docs = drop_repeated_lines(docs)
    return (
        deduped_docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, as written or with other numbers, names and units."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish_corpus(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, StageResult]:
    """Write each filter stage's output and the token id ``sequences`` planned by ``run``. Resumes an interrupted run."""
    sequences_stage = (
        "sequences",
        lambda spark, docs, data_dir: build_training_sequences(docs),
    )
    return run_stages(spark, [*STAGES[:-1], sequences_stage], data_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", metavar="DIR", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        required=True,
        help="a new folder, or that of a stopped run",
    )
    arguments = parser.parse_args(argv)
    for name, result in publish_corpus(
        build_session(), arguments.data, arguments.output
    ).items():
        print(f"{name:<16}{result.rows:>15,}  {result.path}")


if __name__ == "__main__":
    main()

"""Build packed training sequences from raw documents: filter toxic, duplicate and contaminated text, then pack the rest.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in the shared working directory, so executor loss recomputes at most part of one stage.

The three filters preserve all input columns, regardless of name. Null text is treated as empty, long text is not
truncated, and an empty table passes through. See the operator docstrings for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallydock.llm import queries
from tallydock.llm.decontamination import decontaminate
from tallydock.llm.execution import save
from tallydock.llm.jaccard import drop_near_duplicates
from tallydock.llm.toxicity import drop_toxic
from tallydock.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels``. Duplicate rows get the same result."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Duplicate rows get the same result."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest, which assigns each chunk of each row a position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

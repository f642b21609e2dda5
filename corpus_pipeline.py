"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. The corpus directory also provides the labelled
training data for the two classifiers, and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm.decontamination import drop_contaminated
from wattlake.llm.near_duplicates import ChosenPathConfig, drop_near_duplicates
from wattlake.llm.quality import predict_quality
from wattlake.llm.queries import (
    GOOD_FROM,
    TOXIC_FROM,
    quality_model,
    read_table,
    toxicity_model,
    weighted_mix,
)
from wattlake.llm.toxicity import predict_toxicity
from wattlake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty text is treated as having no toxic words."""
    return docs.filter(
        predict_toxicity(toxicity_model(spark, sf_dir))["score"] < TOXIC_FROM
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null or empty text is scored as one empty passage."""
    return docs.filter(
        predict_quality(quality_model(spark, sf_dir))["score"] >= GOOD_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity on five-word shingles, keeping the smallest id in each cluster.

    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, ChosenPathConfig(percent=80, shingle_words=5))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected for the weighted mix, with the words taken per shard. Excludes empty documents."""
    return weighted_mix(docs).filter("taken > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the checkpoint directory as Parquet.

    The four filters evaluate whole documents and pass input columns through unchanged, regardless of
    their names. Only the near-duplicate stage removes duplicate rows. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

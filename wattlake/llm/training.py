"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.tasks import map_texts
from wattlake.llm.words import (
    WHITESPACE_TRANSLATION,
    shingle_hashes,
    split_words,
    text_bytes,
)
from wattlake.session import materialize, register_module_by_value, spread

register_module_by_value(__name__)

SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's document count and total text size in bytes."""

    documents: int
    text_bytes: int


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(fold))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    word_hashes = split_words(text_bytes(texts), WHITESPACE_TRANSLATION).hashes
    return pa.array(
        shingle_hashes(word_hashes, SHINGLE_WORDS).reduced(np.minimum).view(np.int64)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic sample with columns ``doc_id``, ``text`` and ``label``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and
    conflicts resolve to 1. Documents are deduplicated by label and minimum shingle hash, which
    removes exact duplicates and most near duplicates. Otherwise, a text repeated throughout the
    corpus would be overweighted.
    """
    texts = docs.select("doc_id", "text")
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label in (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.documents)
    )
    candidates = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "family", map_texts(_min_shingle_hashes, "long")
    )
    candidates = materialize(
        spread(candidates, "draw").dropDuplicates(["draw", "family"])
    )

    first_doc = F.min(F.struct("draw", F.octet_length("text").alias("size"))).alias(
        "first"
    )
    sizes = candidates.groupBy("family", "label").agg(first_doc)
    running_bytes = F.sum(F.coalesce("first.size", F.lit(0))).over(
        Window.orderBy("first.draw", "family")
    )
    selected_keys = sizes.select(
        "family", "first.draw", running_bytes.alias("so_far")
    ).filter(F.col("so_far") <= limits.text_bytes)
    return candidates.join(
        F.broadcast(materialize(selected_keys)), ["family", "draw"], "left_semi"
    ).drop("family", "draw")

"""Tests for word hashing, recall trial counts, the Bloom filter and grouped mapping."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.bloom import BlockedBloomFilter, bloom_anti_join
from wattlake.llm.recall import min_trials_for_recall
from wattlake.llm.tasks import map_small_groups
from wattlake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    split_words,
    text_bytes,
)

TEXTS = st.lists(
    st.none()
    | st.text("aAbZ0 \t\n\x00.-éÉ\u00a0😀", max_size=60)
    | st.text("ab", min_size=7),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS)
@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TRANSLATION, rb"[0-9a-z\x80-\xff]+"),
    ],
)
def test_word_hashes_match_iff_words_match(rule, pattern, texts):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    hashes = split_words(
        text_bytes(pa.array(["skipped", *texts], pa.string())[1:]), rule
    ).hashes
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    words = [word for text in expected for word in text]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_min_trials_meets_target_and_rejects_perfect_recall():
    assert (
        min_trials_for_recall(
            64, 0.5, lambda similarity: np.full_like(similarity, 0.5), 0.999
        )
        == 10
    )
    with pytest.raises(ValueError):
        min_trials_for_recall(64, 0.5, lambda similarity: similarity, 1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(20_000)
    non_members = spark.range(20_000, 120_000)
    large_bloom, small_bloom = (
        BlockedBloomFilter.of(members, F.col("id"), max_bytes=size)
        for size in (1 << 20, 1024)
    )
    assert small_bloom.blocks.nbytes == 1024
    assert (
        members.filter(
            large_bloom.may_contain(F.col("id")) & small_bloom.may_contain(F.col("id"))
        ).count()
        == 20_000
    )
    assert non_members.filter(large_bloom.may_contain(F.col("id"))).count() < 400


def test_bloom_anti_join_drops_matching_keys_regardless_of_column_names(spark):
    df = create_partitioned_df(
        spark,
        [("a", 1), ("b", 2), ("b", 2), ("c", None), ("d", 3), ("d", 3)],
        "packed_key string, id int",
    )
    keys_df = create_partitioned_df(spark, [(2,), (2,), (None,), (9,)], "id long")
    assert_same_rows(
        collect_rows(bloom_anti_join(df, keys_df)), [("a", 1), ("d", 3), ("d", 3)]
    )
    assert bloom_anti_join(df, keys_df.limit(0)).count() == 6


def test_groups_are_not_split_across_batches(spark):
    def compute_sizes(batch, offsets):
        yield pa.record_batch({"size": np.diff(offsets)})

    df = spark.range(210_000).select((F.col("id") % 30_000).alias("key"))
    assert collect_rows(
        map_small_groups(df, ["key"], compute_sizes, "size long")
        .groupBy("size")
        .count()
    ) == [(7, 30_000)]

"""A blocked Bloom filter for pre-filtering joins, so that most rows of a large table avoid the shuffle.

A key sets one bit in each of the eight 32-bit words of a single block, so a probe touches one
cache line. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_WORDS = 8
BLOCK_BYTES = 4 * BLOCK_WORDS
BIT_INDEX_WIDTH = 5
SPARK_HASH_SEED = 42
XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_index_hash(key: Column) -> Column:
    """Compute a second hash, in which each 5-bit group selects the key's bit in one word of the block."""
    return F.xxhash64(F.lit(1), key)


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for 32-bit or 64-bit integers, treating all values as unsigned."""
    prime1, prime2, prime3, prime4, prime5 = XXH64_PRIMES

    def rotate_left(state: np.ndarray, bits: int) -> np.ndarray:
        return state << bits | state >> 64 - bits

    state = seed + prime5 + values.itemsize
    if values.itemsize == 8:
        state = (
            rotate_left(state ^ rotate_left(values * prime2, 31) * prime1, 27) * prime1
            + prime4
        )
    else:
        state = (
            rotate_left(state ^ values.astype(np.uint64) * prime1, 23) * prime2 + prime3
        )
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set with false positives but no false negatives. Build and probe keys must have the same type."""

    blocks: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        bits_per_key: int = 16,
        max_bytes: int = 1 << 26,
    ) -> Self:
        """Build a filter from the keys in ``df``, which is scanned twice.

        The filter is sent to every task, so its size is capped at ``max_bytes``. Exceeding its capacity
        only raises the false positive rate, which is about 0.1% at 16 bits per key.
        """
        n_blocks = max(1, min(df.count() * bits_per_key // 8, max_bytes) // BLOCK_BYTES)
        bit_indices = [
            F.shiftright("choices", BIT_INDEX_WIDTH * word).bitwiseAND(31)
            for word in range(BLOCK_WORDS)
        ]
        hashed_df = (
            df.filter(key.isNotNull())
            .select(_block(key, n_blocks), _bit_index_hash(key))
            .toDF("block", "choices")
        )
        word_aggs = [
            F.bit_or(F.call_function("shiftleft", F.lit(1), bit.cast("int")))
            for bit in bit_indices
        ]
        block_ids, *words = (
            column.to_numpy()
            for column in hashed_df.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((n_blocks, BLOCK_WORDS), np.int32)
        blocks[block_ids] = np.column_stack(words)
        return cls(blocks)

    def may_contain(self, key: Column) -> Column:
        """Check whether ``key`` may be in the filter. Return false for null and for most absent keys."""
        blocks = self.blocks
        if not blocks.any():
            return F.lit(False)

        @F.arrow_udf("boolean")
        def probe(block_ids: pa.Array, bit_hashes: pa.Array) -> pa.Array:
            bit_indices = (
                bit_hashes.to_numpy()[:, None]
                >> BIT_INDEX_WIDTH * np.arange(BLOCK_WORDS)
                & 31
            )
            return pa.array(
                (blocks[block_ids.to_numpy()] >> bit_indices & 1).all(axis=1)
            )

        return key.isNotNull() & probe(_block(key, len(blocks)), _bit_index_hash(key))

    def possible_places(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the uint64 ``keys`` that may be in a filter built from longs. For use inside a task."""
        seed = np.array([SPARK_HASH_SEED], np.uint64)
        block_ids = _xxhash64(keys, seed).view(np.int64) % len(self.blocks)
        bit_hashes = _xxhash64(keys, _xxhash64(np.ones(1, np.uint32), seed)).view(
            np.int64
        )
        candidates = np.arange(len(keys))
        for word in range(BLOCK_WORDS):
            bit_indices = bit_hashes[candidates] >> BIT_INDEX_WIDTH * word & 31
            candidates = candidates[
                self.blocks[block_ids[candidates], word] >> bit_indices & 1 == 1
            ]
        return candidates


def _row_key(keys_df: DataFrame, key_cols: Sequence[Column]) -> Column:
    key_cols = key_cols or [F.col(name) for name in keys_df.columns]
    return F.struct(
        *(
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(key_cols, keys_df.schema)
        )
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_cols`` may match a row of ``keys_df`` and rows that definitely do not.

    ``key_cols`` defaults to the columns with the same names as those in ``keys_df``. Matching is null-safe.
    """
    may_match = BlockedBloomFilter.of(keys_df, _row_key(keys_df, ())).may_contain(
        _row_key(keys_df, key_cols)
    )
    return df.filter(may_match), df.filter(~may_match)


def anti_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return the rows whose ``key_cols`` match no row of ``keys_df``, regardless of the other column names in ``df``."""
    packed_df = keys_df.select(_row_key(keys_df, ()).alias("packed_key"))
    return df.join(
        packed_df, _row_key(keys_df, key_cols) == packed_df["packed_key"], "left_anti"
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[Column] = ()
) -> DataFrame:
    """Run :func:`anti_join` with a Bloom pre-filter, scanning ``df`` twice but shuffling only possible matches."""
    candidates_df, unmatched_df = split_by_keys(df, keys_df, key_cols)
    return unmatched_df.union(anti_join(candidates_df, keys_df, key_cols))

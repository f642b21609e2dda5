"""Helpers for running vectorised code on size-limited chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.llm.arrays import slice_by_weight
from wattlake.session import register_module_by_value, spread

register_module_by_value(__name__)

# Sized so that the arrays built from a chunk fit in a core's cache. Even empty texts incur per-row overhead.
CHUNK_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 64
OUTPUT_BYTES = 1 << 23


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        texts[chunk_slice]
        for chunk_slice in slice_by_weight(sizes + ROW_OVERHEAD_BYTES, CHUNK_BYTES)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str | Column = "text",
) -> Column:
    """Apply ``func`` to chunks of whole texts as an Arrow UDF. Other columns stay in the JVM."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _chunk_texts(texts)])

    return apply_in_chunks(text_col)


def count_in_texts(
    texts: DataFrame, extract_ids: Callable[[pa.Array], np.ndarray], n_ids: int
) -> np.ndarray:
    """Count how often ``extract_ids`` returns each id below ``n_ids`` across a single-column DataFrame of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for chunk in _chunk_texts(batch.column(0)):
                np.add.at(counts, extract_ids(chunk), 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"thing": seen_ids, "count": counts[seen_ids]})

    totals = np.zeros(n_ids, np.int64)
    if n_ids:
        sums = (
            texts.mapInArrow(count_partition, "thing long, count long")
            .groupBy("thing")
            .sum("count")
            .toArrow()
        )
        totals[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return totals


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups, which is much cheaper than one call per group.

    Grouping keys must be non-null integers. The caller must ensure that every group is small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffered = pa.concat_batches([*pending, batch])
            offsets = _group_bounds(buffered, keys)[:-1]
            pending = [buffered[offsets[-1] :]]
            if offsets[-1]:
                yield from func(buffered[: offsets[-1]], offsets)
        for last_group in pending:
            yield from func(last_group, np.array([0, len(last_group)]))

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, for per-record work such as file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        results, buffered_bytes = [], 0
        for result in func(record for chunk in chunks for record in chunk.to_pylist()):
            results.append(result)
            buffered_bytes += sum(
                len(value) if isinstance(value, bytes | str) else ROW_OVERHEAD_BYTES
                for value in result.values()
            )
            if buffered_bytes >= OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})

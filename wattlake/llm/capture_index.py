"""A two-level index that maps URLs to their capture records.

Each capture is one line, prefixed with its reversed-host key. Lines are sorted into shards of
compressed blocks, and each shard ends with a sparse directory of its blocks' first keys. A lookup is
routed to the shards whose key range it overlaps, binary-searches their directories, and reads only
the matching blocks.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.gzip_members import MemberReader, MemberWriter
from wattlake.llm.tasks import map_records
from wattlake.llm.urls import reversed_host, sort_key
from wattlake.session import register_module_by_value, task_count

register_module_by_value(__name__)

LOCATION = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = (
    f"page_id long, url string, digest string, record {LOCATION}, original {LOCATION}"
)
SHARD_SCHEMA = f"first binary, last binary, directory {LOCATION}"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every line with that prefix.
UPPER_BOUND_SENTINEL = b"\xff"


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ") + 1]


def write_index(
    captures_df: DataFrame,
    folder: str,
    lines_per_block: int = 3000,
    n_shards: int | None = None,
) -> None:
    """Index ``CAPTURE_SCHEMA`` rows in a new folder. The shard manifest is written last and commits the index."""

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        blocks = batched((row["line"] for row in rows), lines_per_block)
        for first_block in islice(blocks, 1):
            with MemberWriter(folder, ".cdxj.gz") as writer:
                entries = []
                for lines in chain([first_block], blocks):
                    entries.append(
                        _extract_key(lines[0])
                        + json.dumps(writer.write(b"\n".join(lines) + b"\n")).encode()
                    )
                directory = writer.write(b"\n".join(entries) + b"\n")
            yield {
                "first": _extract_key(first_block[0]),
                "last": _extract_key(lines[-1]),
                "directory": directory,
            }

    line = F.concat_ws(
        " ", sort_key(F.col("url")), F.to_json(F.struct(*captures_df.columns))
    ).cast("binary")
    lines_df = captures_df.select(line.alias("line"))
    partitioned_df = lines_df.repartitionByRange(
        n_shards or task_count(captures_df.sparkSession), "line"
    )
    map_records(
        partitioned_df.sortWithinPartitions("line"), write_shard, SHARD_SCHEMA
    ).write.parquet(f"{folder}/shards")


def _search_shard(
    reader: MemberReader, directory: dict, prefixes: Iterator[bytes]
) -> Iterator[bytes]:
    """Yield the lines that start with each prefix. Sorted prefixes let consecutive lookups reuse the cached block."""
    entries = reader.read(**directory).splitlines()
    first_keys = [_extract_key(entry) for entry in entries]
    cached_block, lines = None, []
    for prefix in prefixes:
        for block in range(
            max(bisect_left(first_keys, prefix) - 1, 0),
            bisect_left(first_keys, prefix + UPPER_BOUND_SENTINEL),
        ):
            if block != cached_block:
                cached_block = block
                lines = reader.read(
                    **json.loads(entries[block].partition(b" ")[2])
                ).splitlines()
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + UPPER_BOUND_SENTINEL
                )
            ]


class CaptureIndex:
    """Reader for an existing index. Only the shard manifest, with one row per shard, is loaded on the driver."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        manifest = (
            spark.read.schema(SHARD_SCHEMA)
            .parquet(f"{folder}/shards")
            .toArrow()
            .to_pylist()
        )
        self.shards = sorted(manifest, key=itemgetter("first", "last"))

    def captures_of(self, urls_df: DataFrame) -> DataFrame:
        """Look up captures by the canonical form of each ``url``, returning each capture once."""
        return self._search(
            urls_df.select(F.concat(sort_key(F.col("url")), F.lit(" ")))
        )

    def captures_below(self, domains_df: DataFrame) -> DataFrame:
        """Return the captures for each distinct ``domain``, such as ``example.com``, including its subdomains."""
        host = reversed_host(F.concat(F.lit("://"), "domain"))
        prefixes = F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "),:"))
        return self._search(
            domains_df.filter("domain != ''").select(F.explode(prefixes))
        )

    def _search(self, prefixes_df: DataFrame) -> DataFrame:
        folder, shards = self.folder, self.shards
        first_keys, last_keys = (
            [shard[bound] for shard in shards] for bound in ("first", "last")
        )

        @F.arrow_udf("array<int>")
        def find_shards(prefixes: pa.Array) -> pa.Array:
            shard_ranges = [
                range(
                    bisect_left(last_keys, key),
                    bisect_left(first_keys, key + UPPER_BOUND_SENTINEL),
                )
                for key in prefixes.to_pylist()
            ]
            return pa.array(
                [list(shard_range) for shard_range in shard_ranges],
                pa.list_(pa.int32()),
            )

        def search_partition(rows: Iterator[dict]) -> Iterator[dict]:
            with MemberReader(folder) as reader:
                for shard_id, lookups in groupby(rows, itemgetter("shard")):
                    for line in _search_shard(
                        reader,
                        shards[shard_id]["directory"],
                        map(itemgetter("prefix"), lookups),
                    ):
                        yield {"capture": line.partition(b" ")[2]}

        lookups_df = (
            prefixes_df.toDF("prefix")
            .dropna()
            .select(F.col("prefix").cast("binary"))
            .distinct()
        )
        routed_df = lookups_df.withColumn("shard", F.explode(find_shards("prefix")))
        routed_df = routed_df.repartition(
            max(len(shards), 1), "shard"
        ).sortWithinPartitions("shard", "prefix")
        matches_df = map_records(routed_df, search_partition, "capture binary")
        return matches_df.select(
            F.inline(
                F.array(F.from_json(F.col("capture").cast("string"), CAPTURE_SCHEMA))
            )
        )

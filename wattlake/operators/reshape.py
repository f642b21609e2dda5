"""Reshaping operators: explode, union, unpivot column groups and build dense grids."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType

from wattlake.functions.text import quoted
from wattlake.functions.times import SECOND, seconds_between, add_intervals
from wattlake.session import spread, task_count

BLOCK_ITEMS = 2000


def explode_distributed(
    df: DataFrame,
    array_col: str,
    key: str,
    into: tuple[str, str],
    skip: int = 0,
    parse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Explode an array column into a 1-based position column and an item column.

    Arrays are split into blocks and repartitioned across all cores before ``parse`` is applied, so
    one large download does not cause a straggler task. The first ``skip`` items are dropped.
    """
    other_cols = [name for name in df.columns if name != array_col]
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(array_col) - skip, F.lit(1)), F.lit(BLOCK_ITEMS)
    )
    blocks = F.transform(
        block_starts,
        lambda start: F.struct(
            start.alias("_start"),
            F.slice(array_col, start + skip, BLOCK_ITEMS).alias("_block"),
        ),
    )
    blocks_df = spread(
        df.select(*other_cols, F.inline(blocks)),
        key,
        "_start",
        F.xxhash64(F.get("_block", 0)),
    )
    parsed_block = (
        F.transform("_block", lambda item: parse(item)) if parse else F.col("_block")
    )
    position_col, item_col = into
    exploded_df = blocks_df.select(
        *other_cols, "_start", F.posexplode(parsed_block).alias("_offset", item_col)
    )
    return exploded_df.select(
        *other_cols, (F.col("_start") + F.col("_offset")).alias(position_col), item_col
    )


def explode_times(
    df: DataFrame, into: str, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Repeat each row for every timestamp from ``start`` to ``end`` inclusive, ``step`` apart.

    Steps are generated in blocks to avoid building huge arrays for long ranges.
    """
    counted_df = df.withColumns(
        {
            "_first": start,
            "_steps": F.floor(seconds_between(start, end) / (step / SECOND)),
        }
    )
    block_starts = F.when(
        F.col("_steps") >= 0, F.sequence(F.lit(0), "_steps", F.lit(BLOCK_ITEMS))
    )
    blocks_df = counted_df.withColumn("_start", F.explode(block_starts))
    steps = F.sequence("_start", F.least(F.col("_start") + BLOCK_ITEMS - 1, "_steps"))
    exploded_df = blocks_df.withColumn("_step", F.explode(steps)).withColumn(
        into, add_intervals(F.col("_first"), "_step", step)
    )
    return exploded_df.drop("_first", "_steps", "_start", "_step")


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since a long chain of unions is reanalysed at every step."""
    if len(dfs) < 2:
        return dfs[0]
    mid = len(dfs) // 2
    return _balanced_union(dfs[:mid]).unionByName(
        _balanced_union(dfs[mid:]), allowMissingColumns=True
    )


def union_with_schema_merge(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name.

    Missing columns are filled with nulls. Numeric types are widened to a common type, and columns
    with any other type conflict are cast to string so that no value is lost.
    """
    dfs = list(dfs)
    types_by_col: dict[str, set[str]] = {}
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        type_name = (
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
        types_by_col.setdefault(field.name, set()).add(type_name)
    conflicting_cols = {
        name for name, type_names in types_by_col.items() if len(type_names) > 1
    }
    if conflicting_cols:
        dfs = [
            df.withColumns(
                {
                    name: F.col(quoted(name)).cast("string")
                    for name in conflicting_cols & set(df.columns)
                }
            )
            for df in dfs
        ]
    return _balanced_union(dfs)


def column_groups(
    header: Column, group_field: str, suffixes: Mapping[str, str]
) -> Column:
    """Group the columns of a wide header, named ``<group><suffix>``, by their prefix.

    ``suffixes`` maps each measure to its suffix regex. The result has one struct per group, with
    the group name and each measure's position (0 if missing). Exploding it unpivots a wide record
    into one row per group and one column per measure, without a shuffle or a join.
    """
    suffix_pattern = "(?:" + "|".join(suffixes.values()) + r")\z"
    prefixes = F.transform(
        header, lambda name: F.regexp_extract(name, f"^(.+?){suffix_pattern}", 1)
    )

    def build_group_struct(prefix: Column) -> Column:
        header_suffixes = F.transform(
            header,
            lambda name: F.when(
                name.startswith(prefix), F.substr(name, F.length(prefix) + 1)
            ),
        )
        positions = [
            F.array_position(F.transform(header_suffixes, _matches(suffix)), True)
            .cast("int")
            .alias(measure)
            for measure, suffix in suffixes.items()
        ]
        return F.struct(prefix.alias(group_field), *positions)

    return F.transform(
        F.array_remove(F.array_distinct(F.array_compact(prefixes)), ""),
        build_group_struct,
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: text.rlike(rf"^(?:{pattern})\z")


def cross_join_axis(series_df: DataFrame, axis_df: DataFrame) -> DataFrame:
    """Cross join every series with every point on an axis, for inherently dense results.

    The grid is split into tiles, a few per task, and built with an equi-join on the tile. Neither
    side has to fit in memory, and replication grows only with the square root of the task count.
    """
    n_buckets = math.ceil(math.sqrt(4 * task_count(series_df.sparkSession)))

    def replicate_to_tiles(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucketed_df = df.withColumn(bucket_col, F.pmod(F.hash(*df.columns), n_buckets))
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        return spread(replicated_df, "_row", "_column")

    grid_df = (
        replicate_to_tiles(series_df, "_row", "_column")
        .hint("merge")
        .join(replicate_to_tiles(axis_df, "_column", "_row"), ["_row", "_column"])
    )
    return grid_df.drop("_row", "_column")

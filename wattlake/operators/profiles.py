"""Table-level profiling statistics, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import quoted
from wattlake.operators.keys import repartition_by_key
from wattlake.session import create_literal_df


def time_extents(df: DataFrame) -> DataFrame:
    """Return one row per timestamp column with its minimum and maximum values."""
    extents = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(quoted(name)).cast("timestamp_ntz").alias("min_time"),
            F.max(quoted(name)).cast("timestamp_ntz").alias("max_time"),
        )
        for name, dtype in df.dtypes
        if dtype.startswith("timestamp")
    ]
    return df.agg(F.array(*extents).alias("spans")).select(F.inline("spans"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null, distinct value and character counts.

    The table is unpivoted into narrow rows with one value column per data type, and equal values
    are counted before the shuffle. This is much cheaper than one distinct count per column.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_cols = [f"slot_{index}" for index in range(len(dtypes))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(quoted(name) if col_dtype == dtype else "null" for dtype in dtypes),
            ]
        )
        for position, (name, col_dtype) in enumerate(df.dtypes)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) as (position, {', '.join(value_cols)})"
    )
    is_null = F.expr(" and ".join(f"{value_col} is null" for value_col in value_cols))
    counts_df = (
        stacked_df.groupBy("position", *value_cols)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.sum(F.length(value_cols[0]) * F.col("count")).alias("n_chars"),
        )
    )
    columns = [
        (position, name, dtype == "string")
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    columns_df = create_literal_df(
        df.sparkSession, columns, "position int, column_name string, is_text boolean"
    )
    profile_df = columns_df.join(counts_df, "position", "left").fillna(0)
    return profile_df.withColumn(
        "n_chars", F.when(F.col("is_text"), F.col("n_chars"))
    ).drop("position", "is_text")


def key_summary(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with counts of rows, null-key rows, and distinct, duplicate and conflicting keys.

    A key is conflicting if its rows differ. Rows are compared by a 64-bit hash, so only keys and
    hashes are shuffled, and only once.
    """
    value_cols = [F.col(quoted(name)) for name in df.columns if name not in key_cols]
    hashed_df = df.select(
        *key_cols,
        F.xxhash64(F.lit(0), *value_cols, *map(F.isnull, value_cols)).alias("content"),
    )
    has_conflict = (F.min("content") != F.max("content")).alias("differ")
    key_not_null = F.expr(
        " and ".join(f"{quoted(name)} is not null" for name in key_cols)
    )
    # Null keys can cause skew and only need counting, so salt them with their input partition ID.
    salted_df = hashed_df.withColumn(
        "_split", F.when(~key_not_null, F.spark_partition_id())
    )
    group_cols = [*key_cols, "_split"]
    return (
        repartition_by_key(salted_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), has_conflict)
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(~key_not_null, F.col("n_rows"))), F.lit(0)).alias(
                "null_key_rows"
            ),
            F.count_if(key_not_null).alias("distinct_keys"),
            F.count_if(key_not_null & (F.col("n_rows") > 1)).alias("repeated_keys"),
            F.count_if(key_not_null & F.col("differ")).alias("conflicting_keys"),
        )
    )

"""Group aggregates that can be joined back to their rows when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_summary(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the keys and named aggregates of each group, to be joined back to ``df``.

    Adaptive query execution splits a skewed key only if both sides are shuffled for the join. A
    plain aggregate is already partitioned by its keys, so the keys are also computed as aggregates
    here to force that shuffle.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"_{key}") for key in key_cols))
    agg_exprs = {key: F.first(key) for key in key_cols} | aggregates
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).select(
        *agg_exprs
    )

"""Execute declarative query requests from data API clients and dashboards.

A request is a mapping such as::

    {"table": "power_series",
     "filters": [["dataset", "eq", "load"], ["ts", "gte", "2024-04-01"]],
     "bucket": ["ts", 3600],
     "group_by": ["area", "ts"],
     "aggregates": {"mean_mw": ["avg", "cell_value"]},
     "order": [["mean_mw", "desc"]],
     "limit": 20}

Only ``table`` is required. ``bucket`` floors a time column to the given number of seconds, and
``select`` picks the columns of a request without aggregates. Names are validated and values are
always passed as literals, so nothing in a request is executed as SQL.
"""

import operator
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattlake.functions.text import quoted
from wattlake.functions.times import SECOND, time_bucket
from wattlake.sources.landing import Landing
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import Table

REQUEST_FIELDS = (
    "table",
    "filters",
    "bucket",
    "select",
    "group_by",
    "aggregates",
    "order",
    "limit",
)
OPERATORS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "lt": operator.lt,
    "lte": operator.le,
    "gt": operator.gt,
    "gte": operator.ge,
    "is": F.equal_null,
    "in": lambda value, options: value.isin(options),
    "like": F.like,
    "ilike": F.ilike,
    "match": F.rlike,
}
AGGREGATES = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
SORT_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
# A limit gathers the result in a single task. Omit the limit to request larger results.
MAX_LIMIT = 100_000

HIGHEST_LOADS_REQUEST = {
    "table": "power_series",
    "filters": [
        ["dataset", "in", ["load", "load_forecast"]],
        ["ts", "gte", "2024-03-15 00:00:00"],
        ["ts", "lte", "2024-04-15 00:00:00"],
        ["cell_value", "neq", 0],
    ],
    "group_by": ["area", "ts"],
    "aggregates": {
        "total": ["sum", "cell_value"],
        "peak": ["max", "cell_value"],
        "n_rows": ["count", "*"],
    },
    "order": [["peak", "desc"], ["area", "asc"], ["ts", "asc"]],
    "limit": 20,
}


class BadRequest(ValueError):
    """Raised when a request contains an unknown name or an invalid value."""


def _known(name: str, choices: Collection[str], kind: str) -> str:
    if name not in choices:
        raise BadRequest(f"Unknown {kind} {name!r}. Choose from: {', '.join(choices)}.")
    return name


def _column(df: DataFrame, name: str) -> Column:
    return F.col(quoted(_known(name, df.columns, "column")))


def _build_filter(df: DataFrame, col_name: str, op: str, value: Any) -> Column:
    """Build a predicate on one column. A ``not.`` prefix on the operator negates it."""
    column = _column(df, col_name)
    data_type = df.schema[col_name].dataType

    def to_literal(item: Any) -> Column:
        is_number = isinstance(item, int | float) and isinstance(data_type, NumericType)
        return (
            F.lit(item)
            if is_number or item is None
            else F.lit(str(item)).cast(data_type)
        )

    compare = OPERATORS[_known(op.removeprefix("not."), OPERATORS, "operator")]
    predicate = compare(
        column,
        (
            list(map(to_literal, value))
            if isinstance(value, list | tuple)
            else to_literal(value)
        ),
    )
    return ~predicate if op.startswith("not.") else predicate


def _build_aggregate(df: DataFrame, func_name: str, col_name: str) -> Column:
    column = (
        F.lit(1) if (func_name, col_name) == ("count", "*") else _column(df, col_name)
    )
    return AGGREGATES[_known(func_name, AGGREGATES, "aggregate")](column)


def answer(tables: Mapping[str, DataFrame], request: Mapping[str, Any]) -> DataFrame:
    """Run a request against one of ``tables``, adding a ``position`` column if it has both an order and a limit."""
    for field in request:
        _known(field, REQUEST_FIELDS, "request field")
    df = tables[_known(request.get("table"), tables, "table")]
    for name, op, value in request.get("filters", ()):
        df = df.filter(_build_filter(df, name, op, value))
    if "bucket" in request:
        name, seconds = request["bucket"]
        df = df.withColumn(name, time_bucket(_column(df, name), seconds * SECOND))

    group_cols = [_column(df, name) for name in request.get("group_by", ())]
    agg_exprs = [
        _build_aggregate(df, *spec).alias(name)
        for name, spec in request.get("aggregates", {}).items()
    ]
    if agg_exprs:
        df = df.groupBy(*group_cols).agg(*agg_exprs)
    elif group_cols:
        df = df.select(*group_cols).distinct()
    output_cols = [_column(df, name) for name in request.get("select", df.columns)]

    sort_cols = [
        SORT_DIRECTIONS[_known(direction, SORT_DIRECTIONS, "direction")](
            _column(df, name)
        )
        for name, direction in request.get("order", ())
    ]
    df = df.orderBy(*sort_cols) if sort_cols else df
    if "limit" not in request:
        return df.select(*output_cols)
    if request["limit"] not in range(MAX_LIMIT + 1):
        raise BadRequest(f"A limit is a whole number from 0 to {MAX_LIMIT}.")
    position = (
        [F.row_number().over(Window.orderBy(*sort_cols)).alias("position")]
        if sort_cols
        else []
    )
    return df.limit(request["limit"]).select(*position, *output_cols)


def _build_partition_filter(table: Table, request: Mapping[str, Any]) -> Column:
    """Derive a partition pruning predicate from the request's filters on the table's time column."""
    predicate = F.lit(True)
    period_start = F.col("period_start")
    for name, op, value in request.get("filters", ()):
        if name == table.time and op in ("eq", "gt", "gte"):
            predicate &= period_start >= table.period(F.lit(str(value)))
        if name == table.time and op in ("eq", "lt", "lte"):
            predicate &= period_start <= table.period(F.lit(str(value)))
    return predicate


def query_catalog(catalog: Catalog, request: Mapping[str, Any]) -> DataFrame:
    """Run a request against a stored table, named ``DATASET.TABLE``, reading only the required partitions."""
    entries = {
        f"{entry.dataset}.{entry.table.name}": entry for entry in catalog.tables()
    }
    name = _known(request.get("table"), entries, "table")
    return answer(
        {
            name: catalog.read(
                entries[name], _build_partition_filter(entries[name].table, request)
            )
        },
        request,
    )


def adhoc_aggregate_request(
    spark: SparkSession, landing_dir: str, request: Mapping = HIGHEST_LOADS_REQUEST
) -> DataFrame:
    """Run a request against the landed tables. The default request returns the 20 highest loads in a month."""
    return answer(Landing(spark, landing_dir).tables(), request)

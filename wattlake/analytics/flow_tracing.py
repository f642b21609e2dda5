"""Trace the renewable share of each area's electricity supply through cross-border flows.

Under proportional sharing (Bialek 1996), an area's exports have the same mix as its supply::

    share * (generation + imports) = renewable generation + sum of inflow * sender's share

Each timestamp is an independent linear system, solved exactly by block Gauss-Jordan elimination. In each
pass, a task expresses one block of areas in terms of the areas outside it, and a join substitutes the
result for the block's exports. A timestamp therefore takes one pass per block, regardless of its flows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.datasets.power import read_latest_cells
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.session import materialize, register_module_by_value, spread
from wattlake.sources.landing import Landing

register_module_by_value(__name__)

# Matches the column headers of renewable production types.
RENEWABLE_PATTERN = "Solar|Wind|Biomass|Geothermal|Run-of-river|Reservoir|renewable"
AREAS_PER_BLOCK = 1000
SENDERS_PER_BATCH = 1000
# Each area has one supply row for local generation (null sender) and one per area it imports from.
SUPPLY_KEY = ("ts", "blocks", "area", "sender")
AMOUNT_COLUMNS = ("mw", "renewable_mw", "generation_mw", "import_mw")


def _build_supplies(cells: DataFrame, areas_per_block: int) -> DataFrame:
    """Build supply rows for all areas with generation. Each local generation row also holds the area's totals."""
    label = F.col("column_label")
    is_flow = F.col("dataset") == "crossborder_flows"
    is_supply = F.when(is_flow, label != F.col("area")).otherwise(
        ~label.contains("Actual Consumption")
    )
    endpoint_cols = F.when(is_flow, label).otherwise(F.col("area")).alias(
        "area"
    ), F.when(is_flow, F.col("area")).alias("sender")
    supplies = (
        cells.filter(is_supply & (F.col("cell_value") > 0))
        .groupBy("ts", *endpoint_cols)
        .agg(
            F.sum("cell_value").alias("mw"),
            F.sum(
                F.when(
                    ~is_flow & label.rlike(RENEWABLE_PATTERN), F.col("cell_value")
                ).otherwise(0.0)
            ).alias("renewable_mw"),
        )
    )
    supplies = materialize(supplies)
    generation = supplies.filter("sender is null")
    flows = supplies.join(
        generation.selectExpr("ts", "area as sender"), ["ts", "sender"], "left_semi"
    )
    flows = flows.join(generation, ["ts", "area"], "left_semi")
    imports = flows.groupBy("ts", "area").agg(F.sum("mw").alias("import_mw"))
    local_supply = generation.join(imports, ["ts", "area"], "left").withColumn(
        "generation_mw", F.col("mw")
    )
    block_counts = generation.groupBy("ts").agg(
        F.ceil(F.count("*") / areas_per_block).alias("blocks")
    )
    return materialize(
        union_with_schema_merge([local_supply, flows])
        .fillna(0.0)
        .join(block_counts, "ts")
        .select(*SUPPLY_KEY, *AMOUNT_COLUMNS)
    )


def _solve_mixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve for the fractions of each area's supply that come from in-block generation and from external senders."""
    supplies = pa.concat_batches(list(batches))
    generation = supplies.filter(pc.is_null(supplies["sender"]))
    receiver_idx, sender_idx = (
        pc.index_in(supplies[name], generation["area"]).fill_null(-1).to_numpy()
        for name in ("area", "sender")
    )
    mw = supplies["mw"].to_numpy()
    is_internal = sender_idx >= 0
    balance_matrix = np.diag(np.bincount(receiver_idx, mw))
    balance_matrix[receiver_idx[is_internal], sender_idx[is_internal]] = -mw[
        is_internal
    ]
    inverse = np.linalg.inv(balance_matrix)
    columns = dict(zip(generation.column_names, generation.columns))
    yield pa.record_batch(
        columns
        | {
            name: inverse @ generation[name].to_numpy()
            for name in ("mw", "renewable_mw")
        }
    )

    external_rows = np.flatnonzero(
        ~is_internal & pc.is_valid(supplies["sender"]).to_numpy(zero_copy_only=False)
    )
    external_senders = supplies["sender"].take(external_rows).dictionary_encode()
    batch_ids, column_idx = np.divmod(
        external_senders.indices.to_numpy(), SENDERS_PER_BATCH
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        inflows = np.zeros((len(generation), column_idx[in_batch].max() + 1))
        inflows[receiver_idx[external_rows[in_batch]], column_idx[in_batch]] = mw[
            external_rows[in_batch]
        ]
        shares = inverse @ inflows
        area_idx, sender_offsets = np.nonzero(shares > 0)
        mix_columns = {
            name: generation[name].take(area_idx) for name in SUPPLY_KEY
        } | dict.fromkeys(AMOUNT_COLUMNS, np.zeros(len(area_idx)))
        senders = external_senders.dictionary.take(
            batch_id * SENDERS_PER_BATCH + sender_offsets
        )
        yield pa.record_batch(
            mix_columns | {"sender": senders, "mw": shares[area_idx, sender_offsets]}
        )


def _in_block(endpoint_col: str, block: int) -> str:
    return (
        f"{endpoint_col} is not null and pmod(hash({endpoint_col}), blocks) = {block}"
    )


def _solve_block_mixes(supplies: DataFrame, block: int) -> DataFrame:
    return (
        spread(supplies.filter(_in_block("area", block)), "ts")
        .groupBy("ts")
        .applyInArrow(_solve_mixes, supplies.schema)
    )


def _substitute_block_exports(
    supplies: DataFrame, mixes: DataFrame, block: int
) -> DataFrame:
    """Replace each export from a block with the sender's solved mix, dropping self-loops since they cancel out."""
    external_supplies = supplies.filter(f"not ({_in_block('area', block)})")
    sender_mixes = mixes.selectExpr(
        "ts", "area as sender", "struct(sender, mw, renewable_mw) as mix"
    )
    substituted = (
        external_supplies.filter(_in_block("sender", block))
        .join(sender_mixes, ["ts", "sender"])
        .withColumns(
            {
                "sender": F.col("mix.sender"),
                "mw": F.col("mw") * F.col("mix.mw"),
                "renewable_mw": F.col("mw") * F.col("mix.renewable_mw"),
            }
        )
    )
    unchanged = external_supplies.filter(f"not ({_in_block('sender', block)})")
    combined = union_with_schema_merge(
        [mixes, unchanged, substituted.drop("mix")]
    ).filter("sender is distinct from area")
    return combined.groupBy(*SUPPLY_KEY).agg(
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
    )


def renewable_shares(
    cells: DataFrame, areas_per_block: int = AREAS_PER_BLOCK
) -> DataFrame:
    """Compute generation, imports and renewable share per timestamp and generating area from the latest cells."""
    supplies = _build_supplies(cells, areas_per_block)
    # Timestamps with a single block have no exports to substitute, so their mixes are the final shares.
    solved = [_solve_block_mixes(supplies.filter("blocks = 1"), 0)]
    supplies = supplies.filter("blocks > 1")
    for block in range(supplies.select(F.max("blocks")).first()[0] or 0):
        supplies = materialize(
            _substitute_block_exports(
                supplies, materialize(_solve_block_mixes(supplies, block)), block
            )
        )
        solved.append(supplies.filter(F.col("blocks") == block + 1))
        supplies = supplies.filter(F.col("blocks") > block + 1)
    share = (F.col("renewable_mw") / F.col("mw")).alias("renewable_share")
    return union_with_schema_merge(solved).select(
        "area", "ts", "generation_mw", "import_mw", share
    )


def renewable_share_tracing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the hourly renewable share of each area's combined generation and imports."""
    return renewable_shares(
        read_latest_cells(
            Landing(spark, landing_dir), "generation", "crossborder_flows"
        )
    )

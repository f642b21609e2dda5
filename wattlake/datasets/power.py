"""European electricity series: generation, prices, load, forecasts, border flows and plants.

The data lands as individual cells of wide-format responses. A cell may be refetched and revised, so
every job deduplicates to its latest version. An incremental load recomputes the days that received
new cells, however late they arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import number
from wattlake.functions.text import identifier
from wattlake.operators.keys import collect_few, latest
from wattlake.operators.reshape import cross_join_axis
from wattlake.plans.ledgers import Arrivals
from wattlake.plans.loading import Load, load_into
from wattlake.session import materialize
from wattlake.sources.delimited import CSV, Field, read_records
from wattlake.sources.landing import Landing
from wattlake.warehouse.merging import merge_changes, refresh, delete_by_keys
from wattlake.warehouse.store import (
    Dataset,
    Table,
    repartition_for_write,
    get_write_partition_columns,
)
from wattlake.warehouse.wide import MAX_COLUMNS, append_wide, read_cells

NET_GENERATION = Table(
    "net_generation",
    "ts",
    "month",
    key=("area", "ts", "production_type"),
    lookup=("area",),
)
AREA_SERIES = Table(
    "area_series",
    "ts",
    "month",
    key=("table_name", "area", "ts"),
    lookup=("area",),
    routed=True,
)
AREAS = Table("areas")
BORDER_FLOWS = Table(
    "crossborder_flows",
    "ts",
    "month",
    key=("ts", "from_area", "to_area"),
    lookup=("pair",),
)
PLANT_GENERATION = Table(
    "plant_generation",
    "ts",
    "month",
    key=("country", "plant_name", "plant_type", "ts"),
    lookup=("plant_name",),
)
OTHER_CELLS = Table(
    "other_cells",
    "ts",
    "month",
    key=("area", "dataset", "column_label", "ts"),
    lookup=("dataset",),
)
UNIT_CAPACITIES = Table(
    "unit_capacities", "valid_from", "year", lookup=("country", "unit_code")
)
PLANT_NAMES = Table("plant_names")
PLANTS = Table("plants")

SERIES_KEY = ("area", "dataset", "column_label")
CELL_KEY = (*SERIES_KEY, "ts")
AREA_DATASETS = (
    "day_ahead_prices",
    "load",
    "load_forecast",
    "generation_forecast",
    "wind_and_solar_forecast",
)
PLANT_FIELDS = {
    "eic_code": Field("eic_code"),
    "name": Field("name"),
    "company": Field("company"),
    "country": Field("country"),
    "capacity": Field("capacity", number),
    "energy_source": Field("energy_source"),
    "lon": Field("lon", number),
    "lat": Field("lat", number),
}
PLANT_LABEL_PATTERN = r"(?s)^\('(.*)', '(.*)'\)\z"


def _get_latest_cells(cells: DataFrame) -> DataFrame:
    return latest(
        cells, (*CELL_KEY, *get_write_partition_columns(cells)), "fetched_at"
    ).drop("fetched_at")


def _read_incoming_cells(
    load: Load, table: Table, condition: Column | str
) -> Arrivals | None:
    """Read matching cells. Counts per series and month, shared by all jobs, provide names and sizes without a scan."""
    return load.arrivals(table, "power_series", "ts", condition, series=SERIES_KEY)


def _upsert_cells(
    load: Load,
    table: Table,
    incoming: Arrivals,
    series_key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform and upsert the latest cells. Each output row must derive from one timestamp and ``series_key``."""
    if load.only_extends(table, incoming):
        repartitioned = repartition_for_write(
            table, incoming.unseen, series_key, incoming.counts, F.col("n_rows")
        )
        load.append(table, transform(_get_latest_cells(repartitioned)))
    else:
        refresh(load, table, transform(_get_latest_cells(incoming.whole_days())))


def read_latest_cells(landing: Landing, *datasets: str) -> DataFrame:
    """Read the latest ``cell_value`` of each cell in the given datasets, or in all datasets by default."""
    cells = landing.table("power_series")
    return _get_latest_cells(
        cells.filter(F.col("dataset").isin(*datasets)) if datasets else cells
    )


def normalize_label(label: str | Column, underscore: str = " ") -> Column:
    """A raw header as a name: ``('Solar', 'Actual Aggregated')`` is ``solar_actual_aggregated``."""
    return identifier(label, remove="(),'", underscore=underscore)


def series_name(label: Column) -> Column:
    """Return the normalized series name. Single-series responses use the header 0, which maps to ``value``."""
    name = normalize_label(label)
    return F.when(name == "0", "value").otherwise(name)


def production_type(name: str | Column) -> Column:
    """Extract the production type from a generation series name."""
    return F.regexp_replace(name, r"_actual_(?:aggregated|consumption)\z", "").alias(
        "production_type"
    )


def net_generation(cells: DataFrame, underscore: str = " ") -> DataFrame:
    """Compute output minus self-consumption per area, timestamp and production type, treating nulls as 0."""
    normalized = cells.withColumn("name", normalize_label("column_label", underscore))
    power = F.coalesce("cell_value", F.lit(0.0))
    signed_power = F.when(
        F.col("name").endswith("_actual_consumption"), -power
    ).otherwise(power)
    grouped = normalized.groupBy(
        "area", "ts", production_type("name"), *get_write_partition_columns(cells)
    )
    return grouped.agg(F.sum(signed_power).alias("net_mw"))


def load_net_generation(load: Load) -> None:
    """Upsert net generation. The table is in long format, so new production types need no schema change."""
    if incoming := _read_incoming_cells(load, NET_GENERATION, "dataset = 'generation'"):
        _upsert_cells(load, NET_GENERATION, incoming, ["area"], net_generation)


def merge_lookup_table(load: Load, table: Table, entries: DataFrame) -> None:
    """Overwrite a lookup table with the deduplicated union of its existing and new entries."""
    if table in load.stored:
        entries = entries.unionByName(load.stored.read(table))
    load.replace(table, entries.distinct())


def load_area_series(load: Load) -> None:
    """Upsert prices, load and forecasts into one table per dataset, with a column per series."""
    if not (incoming := _read_incoming_cells(load, AREA_SERIES, "true")):
        return
    merge_lookup_table(load, AREAS, incoming.counts.select("area"))

    def route_to_tables(cells: DataFrame) -> DataFrame:
        return cells.filter(F.col("dataset").isin(*AREA_DATASETS)).withColumnRenamed(
            "dataset", "table_name"
        )

    if is_append_only := load.only_extends(AREA_SERIES, incoming):
        counts = route_to_tables(incoming.counts)
        repartitioned = repartition_for_write(
            AREA_SERIES,
            route_to_tables(incoming.unseen),
            ["area"],
            counts,
            F.col("n_rows"),
        )
        versions = repartitioned.withColumnRenamed("table_name", "dataset")
    else:
        versions = incoming.whole_days()
    cells = route_to_tables(_get_latest_cells(versions)).fillna({"cell_value": 0.0})
    if load.stored.parts(AREA_SERIES) and not is_append_only:
        changed_keys = materialize(
            route_to_tables(incoming.unseen).select(*AREA_SERIES.key).distinct()
        )
        affected = load.stored.touched_by(AREA_SERIES, changed_keys)
        delete_by_keys(load, AREA_SERIES, changed_keys, among=affected)
        existing = read_cells(affected, AREA_SERIES).withColumnsRenamed(
            {"label": "column_label", "value": "cell_value"}
        )
        cells = cells.unionByName(
            existing.join(cells, [*AREA_SERIES.key, "column_label"], "left_anti")
        )
        cells = cells.join(changed_keys, changed_keys.columns, "left_semi")
    # The collected list is bounded: each area and timestamp has at most one cell per table column.
    group_key = (*AREA_SERIES.key, *get_write_partition_columns(cells))
    grouped = cells.groupBy(*group_key).agg(
        F.collect_list(F.struct("column_label", "cell_value")).alias("series")
    )
    rows = grouped.selectExpr(
        *group_key, "series.column_label as labels", "series.cell_value as cells"
    )
    append_wide(load, AREA_SERIES, rows, column_name=series_name)


def load_border_flows(load: Load) -> None:
    """Upsert flows for all directed area pairs on a shared time axis, leaving missing flows null."""
    if not (
        incoming := _read_incoming_cells(
            load, BORDER_FLOWS, "dataset = 'crossborder_flows'"
        )
    ):
        return
    column_mapping = {
        "area": "from_area",
        "column_label": "to_area",
        "cell_value": "flow_mw",
    }
    pairs = (
        incoming.counts.withColumnsRenamed(column_mapping)
        .select("from_area", "to_area")
        .distinct()
    )
    is_append_only = load.only_extends(BORDER_FLOWS, incoming)
    cells = incoming.unseen if is_append_only else incoming.whole_days()
    if parts := load.stored.parts(BORDER_FLOWS):
        # Every period contains all pairs, so a new pair must be backfilled for all earlier timestamps.
        existing_pairs = (
            load.stored.only(lambda part: part.period == parts[-1].period)
            .read(BORDER_FLOWS)
            .select(*pairs.columns)
        )
        if not pairs.subtract(existing_pairs).isEmpty():
            cells, is_append_only = incoming.covered, False
        pairs = pairs.union(existing_pairs).distinct()
    grid = cross_join_axis(pairs, cells.select("ts").distinct())
    # Grid rows have a null fetched_at, so deduplication prefers any landed version of the same cell.
    versions = cells.withColumnsRenamed(column_mapping).unionByName(
        grid, allowMissingColumns=True
    )
    pair = F.lower(F.concat_ws("-", "from_area", "to_area")).alias("pair")
    flows = latest(versions, BORDER_FLOWS.key, "fetched_at").select(
        *BORDER_FLOWS.key, pair, "flow_mw"
    )
    if is_append_only:
        load.append(BORDER_FLOWS, flows)
    else:
        refresh(load, BORDER_FLOWS, flows)


def border_flows_wide(dataset: Dataset, areas: Sequence[str]) -> DataFrame:
    """Pivot the stored flows from and to the given areas into one column per directed pair."""
    flows = dataset.read(BORDER_FLOWS).filter(
        F.col("from_area").isin(*areas) | F.col("to_area").isin(*areas)
    )
    pairs = sorted(
        row.pair
        for row in collect_few(flows.select("pair").distinct(), MAX_COLUMNS, "pairs")
    )
    return flows.groupBy("ts").pivot("pair", pairs).max("flow_mw")


def is_plant() -> Column:
    """Check whether a cell's header matches the plant label format ``('NAME', 'TYPE')``."""
    return F.col("column_label").rlike(PLANT_LABEL_PATTERN)


def extract_plant_columns() -> list[Column]:
    """Extract ``country``, ``plant_name`` and ``plant_type`` from a plant cell's area and header."""
    return [
        F.col("area").alias("country"),
        F.regexp_extract("column_label", PLANT_LABEL_PATTERN, 1).alias("plant_name"),
        F.regexp_extract("column_label", PLANT_LABEL_PATTERN, 2).alias("plant_type"),
    ]


def _select_plant_generation(cells: DataFrame) -> DataFrame:
    value = F.coalesce("cell_value", F.lit(0.0)).alias("value")
    return cells.filter(is_plant()).select(
        *extract_plant_columns(), "ts", value, *get_write_partition_columns(cells)
    )


def load_plant_generation(load: Load) -> None:
    """Upsert generation per plant, report non-plant headers and update the plant name lookup table."""
    if not (
        incoming := _read_incoming_cells(
            load, PLANT_GENERATION, "dataset = 'per_plant'"
        )
    ):
        return
    headers = incoming.counts.select("area", "column_label").distinct()
    load.report(
        "per_plant",
        headers.filter(~is_plant()).withColumnRenamed("column_label", "source"),
        "not a plant",
    )
    merge_lookup_table(
        load, PLANT_NAMES, headers.filter(is_plant()).select(*extract_plant_columns())
    )
    _upsert_cells(
        load,
        PLANT_GENERATION,
        incoming,
        ["area", "column_label"],
        _select_plant_generation,
    )


def load_other_cells(load: Load) -> None:
    """Store cells that map to no other table in raw form, and report unknown datasets."""
    is_known = F.col("dataset").isin(
        *AREA_DATASETS, "generation", "crossborder_flows", "per_plant"
    )
    if incoming := _read_incoming_cells(
        load, OTHER_CELLS, ~is_known | (F.col("dataset") == "per_plant") & ~is_plant()
    ):
        unknown_datasets = (
            incoming.counts.filter(~is_known)
            .select(F.col("dataset").alias("source"))
            .distinct()
        )
        load.report("power_series", unknown_datasets, "unknown dataset")
        if incoming.counts.isEmpty():
            load.declare(OTHER_CELLS, _get_latest_cells(incoming.unseen).schema)
        else:
            refresh(load, OTHER_CELLS, _get_latest_cells(incoming.whole_days()))


def _get_latest_unit_lists(units: DataFrame) -> DataFrame:
    latest_fetches = units.groupBy("country", "list_year").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_units = units.join(latest_fetches, latest_fetches.columns, "left_semi")
    return latest_units.groupBy(*units.drop("is_new").columns).agg(
        F.every("is_new").alias("is_new")
    )


def load_unit_capacities(load: Load) -> None:
    """Load each area's yearly lists of generating units. A refetched list fully replaces the stored version."""
    if incoming := load.arrivals(UNIT_CAPACITIES, "unit_capacities", time=None):
        units = incoming.unseen.withColumnRenamed("area", "country").fillna(
            0.0, ["voltage_kv", "installed_mw"]
        )
        updates = units.withColumn(
            "valid_from", F.make_date("list_year", F.lit(1), F.lit(1))
        )
        merge_changes(load, UNIT_CAPACITIES, updates, _get_latest_unit_lists)


def parse_geolocated_plants(files: DataFrame) -> DataFrame:
    """Parse power plant lists, dropping records without coordinates."""
    plants = read_records(files, CSV, PLANT_FIELDS).select(
        F.col("source").alias("file_path"), *PLANT_FIELDS
    )
    return plants.dropna(subset=["lon", "lat"])


def load_plants(load: Load) -> None:
    """Overwrite the plants table with the plants that have coordinates and an EIC code."""
    load.replace(
        PLANTS,
        parse_geolocated_plants(load.texts("plant_list")).filter(
            "eic_code is not null"
        ),
    )


def net_generation_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return net generation in MW per area, timestamp and production type."""
    return load_into(spark, landing_dir, target, load_net_generation).read(
        NET_GENERATION
    )


def area_series_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest prices, load and forecasts and return each stored cell with its raw header and normalized name."""
    cells = read_cells(
        load_into(spark, landing_dir, target, load_area_series), AREA_SERIES
    )
    return cells.select(
        F.col("table_name").alias("dataset"),
        "area",
        F.col("label").alias("column_label"),
        "ts",
        series_name(F.col("label")).alias("series"),
        "value",
    )


def crossborder_flow_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """The physical flow over every directed border at every time that any border reports."""
    return load_into(spark, landing_dir, target, load_border_flows).read(BORDER_FLOWS)


def plant_generation_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return generation in MW per power plant and timestamp."""
    return load_into(spark, landing_dir, target, load_plant_generation).read(
        PLANT_GENERATION
    )


def unit_capacity_ingest(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and return installed capacity per generating unit from the latest version of each area's yearly list."""
    capacities = load_into(spark, landing_dir, target, load_unit_capacities).read(
        UNIT_CAPACITIES
    )
    return capacities.drop("valid_from", "fetched_at")


def plant_list_load(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Load and return the power plants that have coordinates and an EIC code."""
    return load_into(spark, landing_dir, target, load_plants).read(PLANTS)

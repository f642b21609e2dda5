"""Transmission system balance tables: forecasts, activated reserve, redispatch and more."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import german_number
from wattlake.functions.text import identifier, path_part
from wattlake.functions.times import ISO_DATE_PATTERN, moment
from wattlake.plans.loading import Load, load_into
from wattlake.sources.delimited import (
    Dialect,
    Field,
    headers_after,
    melt_cells,
    read_records,
)
from wattlake.warehouse.store import Table

BALANCES = Table(
    "balances",
    time="starts_at",
    grain="year",
    key=("table_name", "file_path", "starts_at"),
    lookup=("series",),
    routed=True,
)


class PublicationSchedule(NamedTuple):
    """A table's start time and the delay until its values are final."""

    first: datetime
    delay: timedelta = timedelta(days=1)


# Per-table overrides of the default start time (UTC) and publication delay.
PUBLICATION_SCHEDULES = {
    "redispatch": PublicationSchedule(datetime(2021, 10, 1)),
    "aktivierte_srl": PublicationSchedule(datetime(2014, 2, 25, 23)),
    "aktivierte_mrl": PublicationSchedule(datetime(2011, 6, 26, 22)),
    "value_of_avoided_activation": PublicationSchedule(datetime(2023, 11, 1)),
    "nrv_saldo": PublicationSchedule(datetime(2023, 11, 1), timedelta(days=30)),
    "rz_saldo": PublicationSchedule(datetime(2023, 11, 1), timedelta(days=30)),
}
DEFAULT_PUBLICATION_SCHEDULE = PublicationSchedule(datetime(2011, 3, 31, 22))
# These forecasts are published as complete datasets, so they are loaded only once.
FORECASTS = ("prognose_solar", "prognose_wind")


def _parse_utc_time(text: Column) -> Column:
    return F.regexp_extract(
        text, rf"^({ISO_DATE_PATTERN} \d\d:\d\d) UTC\z", 1
    ).try_cast("timestamp_ntz")


def is_final(now: datetime) -> Column:
    """Return a predicate for rows between their table's start time and ``now`` minus its publication delay.

    Forecast rows are always final.
    """

    def in_final_range(schedule: PublicationSchedule) -> Column:
        starts_at = F.col("starts_at")
        return (starts_at >= moment(schedule.first)) & (
            starts_at < moment(now - schedule.delay)
        )

    condition = F.when(F.col("table_name").isin(*FORECASTS), True)
    for table_name, schedule in PUBLICATION_SCHEDULES.items():
        condition = condition.when(
            F.col("table_name") == table_name, in_final_range(schedule)
        )
    return condition.otherwise(in_final_range(DEFAULT_PUBLICATION_SCHEDULE))


def load_balances(load: Load) -> None:
    """Append final values from each table's high-water mark onward, and report files with late-arriving data."""
    loaded_forecasts = [
        name for name in FORECASTS if name in load.stored.members(BALANCES)
    ]
    files_df = load.texts("system_balance").withColumn(
        "table_name", path_part("source", 1)
    )
    records_df = read_records(
        files_df.filter(~F.col("table_name").isin(loaded_forecasts)),
        Dialect(separator=";"),
        {"starts_at": Field(1, _parse_utc_time), "ends_at": Field(2, _parse_utc_time)},
        labels=F.transform(
            headers_after(2), lambda name: identifier(name, remove="()")
        ),
    )
    melted_df = melt_cells(records_df.filter(is_final(load.now)), german_number)
    renamed_df = melted_df.withColumnsRenamed(
        {"source": "file_path", "label": "series"}
    )
    balances_df = renamed_df.select(
        "file_path", "table_name", "starts_at", "ends_at", "series", "value"
    )
    load.append(BALANCES, load.resume(BALANCES, balances_df, "file_path"))


def system_balance_ingest(
    spark: SparkSession,
    landing_dir: str,
    target: str | None = None,
    now: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Load all balance tables and return the values that are final as of ``now``, in long format."""
    return load_into(spark, landing_dir, target, load_balances, now=now).read(BALANCES)

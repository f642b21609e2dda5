"""SQL interface to a store: one namespace per dataset, plus time series helper functions."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from wattlake.datasets.renewables import (
    NATIONAL_CAPACITY,
    create_capacity_totals_function,
)
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.store import list_datasets

TIME_BUCKET_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, moment TIMESTAMP_NTZ)
    RETURNS TIMESTAMP_NTZ
    RETURN moment - CAST(
        pmod(CAST(moment - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)), CAST(width AS DECIMAL(20, 6)))
        AS INTERVAL SECOND
    )
"""


def open_for_sql(
    spark: SparkSession, store: str, prefix: str = "", wanted: Collection[str] = ()
) -> Catalog:
    """Register a store's datasets, or only those in ``wanted``, along with the SQL helper functions.

    ``time_bucket(INTERVAL 1 HOUR, ts)`` returns the start of the bucket containing a timestamp, and
    ``national_capacity_totals()`` is a table function over the national capacities, if they are stored.
    """
    spark.sql(TIME_BUCKET_DDL)
    for dataset in list_datasets(spark, store).values():
        if NATIONAL_CAPACITY in dataset:
            create_capacity_totals_function(dataset)
    return Catalog.of_store(spark, store, prefix, wanted)

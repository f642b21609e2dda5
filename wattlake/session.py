"""Spark session setup, shared scratch storage and execution helpers."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8
# Minimum, target and maximum rows per task for aggregations and sorts.
MIN_ROWS_PER_TASK = 25_000
ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_500_000
# Up to this many partitions, Spark streams shuffle output directly to files. Above it, each task buffers its output.
STREAMED_SHUFFLE_WIDTH = 200

# Settings for all deployments. They do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, and they run several times slower when interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Local mode tuning: use all cores even for small inputs, and reduce per-job and per-file overhead.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:InitialRAMPercentage=12",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)
LOCAL_SETTINGS = {
    "spark.driver.memory": "12g",
    "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
    "spark.buffer.pageSize": "4m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session() -> SparkSession:
    """Get or create the session configured by spark-submit, on a cluster or any other deployment."""
    return SparkSession.builder.appName("wattlake").config(map=SETTINGS).getOrCreate()


def local_session(
    cores: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    runtime_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="wattlake-catalog-"),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("wattlake")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | runtime_settings | (settings or {})
    ).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to aggregate or sort ``n_rows`` rows in bounded memory.

    Spark sizes tasks by compressed bytes, but time series are about 30 times larger in memory.
    """
    parallelism = min(task_count(spark), n_rows // MIN_ROWS_PER_TASK)
    target_tasks = min(math.ceil(n_rows / ROWS_PER_TASK), STREAMED_SHUFFLE_WIDTH)
    return max(1, parallelism, target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder that ``spark.checkpoint.dir`` names.

    The paths of one application share a parent, which can be expired once it has ended. Only a
    local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wattlake-{sc.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage with the given Parquet ``options`` and read them back.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size
    statistics: in a join, the result is broadcast only if it is below the session's broadcast
    threshold. Otherwise it is shuffled, and adaptive query execution splits skewed partitions.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of catalog entries, as a local relation that needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def spread(rows: DataFrame, *unique_key: str | Column) -> DataFrame:
    """Repartition across all cores. Use for rows that are cheap to shuffle but costly to process, like raw text."""
    return rows.repartition(task_count(rows.sparkSession), *unique_key)


def run_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

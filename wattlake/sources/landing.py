"""Readers for the landing zone, which holds the raw rows and downloads written by the fetchers."""

import re
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wattlake.files import Folder
from wattlake.functions.times import EPOCH, moment
from wattlake.operators.keys import exclude_values
from wattlake.sources.archives import unpack_bundles

SCHEMAS = {
    "gas_flows": (
        "operatorkey string, operatorlabel string, pointkey string, pointlabel string, directionkey string, "
        "indicator_name string, periodfrom timestamp_ntz, periodto timestamp_ntz, flow_value double, "
        "flowstatus string, itemremarks string, lastupdate timestamp_ntz"
    ),
    "meter_readings": "lclid string, stdortou string, read_at timestamp_ntz, kwh_hh string",
    "weather_grid": (
        "valid_time timestamp_ntz, latitude double, longitude double, step_hours int, "
        "u10 double, v10 double, t2m double, ssr double, tp double"
    ),
    "power_series": (
        "area string, dataset string, column_label string, ts timestamp_ntz, cell_value double, "
        "fetched_at timestamp_ntz"
    ),
    "auctions": (
        "auction_id string, corridor string, horizon string, auction_date string, offeredcapacity double, "
        "allocatedcapacity double, auctionprice double"
    ),
    "auction_bids": (
        "auction_id string, producthour string, quantity bigint, price double, awardedquantity bigint, "
        "resoldquantity bigint, productminutesdelivered bigint"
    ),
    "registry_updates": (
        "update_id bigint, schema_name string, submitted_at timestamp_ntz, data_date string, "
        "data_source string, license string, description string, contact string, temporal_start string, "
        "temporal_end string"
    ),
    "market_rates": "symbol string, rate_date date, close_rate double",
    "area_shapes": (
        "shape_id bigint, layer string, area_code string, levl_code int, cntr_code string, "
        "area_name string, geojson string"
    ),
    "master_data": (
        "kind string, code string, building_id string, lat double, lon double, beschreibung string, "
        "strasse string, plz string, stadt string, eic_code string, area_name string, time_zone string"
    ),
    "unit_capacities": (
        "area string, list_year int, unit_code string, unit_name string, production_type string, "
        "voltage_kv double, installed_mw double, fetched_at timestamp_ntz"
    ),
    "parking_counts": "parking_id string, read_at timestamp_ntz, free_spaces int",
    "grib_files": "file_id bigint, feed string, file_path string, fetched_at timestamp_ntz, payload binary",
    "text_files": "file_id bigint, feed string, file_path string, fetched_at timestamp_ntz, payload string",
    "binary_files": "file_id bigint, feed string, file_path string, fetched_at timestamp_ntz, payload binary",
    "api_responses": (
        "response_id bigint, feed string, request_key string, fetched_at timestamp_ntz, payload string"
    ),
}
# Supported landing file formats and their Spark reader options.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class DownloadLog(NamedTuple):
    """A download log table and the names of its sequence number and source columns."""

    table: str
    serial: str
    source: str


TEXT_FILES = DownloadLog("text_files", "file_id", "file_path")
BINARY_FILES = DownloadLog("binary_files", "file_id", "file_path")
GRIB_FILES = DownloadLog("grib_files", "file_id", "file_path")
API_RESPONSES = DownloadLog("api_responses", "response_id", "request_key")

# Matches a blank payload, or an HTML page whose title or first heading starts with 503.
FAILED_DOWNLOAD_PATTERN = r"(?i)^\uFEFF?\s*+(?:\z|(?:<(?!h1|title)[^>]*+>\s*+)*+<(?:h1|title)[^>]*+>\s*+503\b)"


def is_failed_download() -> Column:
    """Check whether a text ``payload`` is empty or an error page. Truncation is detected by the readers."""
    return F.col("payload").rlike(FAILED_DOWNLOAD_PATTERN)


class Landing:
    """Reader for a landing zone directory.

    Already decoded rows are stored in ``NAME.parquet``, ``NAME.csv`` or ``NAME.json``, each a file
    or a directory of files. Downloads are stored in the ``text_files``, ``binary_files``, ``grib_files`` and
    ``api_responses`` logs, one row per download, or as plain files in a directory tree named after their feed.

    Downloads are returned as ``source`` (the path or request key) and ``payload``. Only the latest
    download per source is used, with no fallback to an older one if it failed. Set ``fetched_before``
    (UTC) for a point-in-time view of the downloads.
    """

    def __init__(
        self, spark: SparkSession, path: str, fetched_before: datetime | None = None
    ):
        self.spark = spark
        self.fetched_before = fetched_before
        self.folder = Folder(spark, path)

    def _format(self, name: str) -> str | None:
        return next(
            (
                file_format
                for file_format in FORMAT_OPTIONS
                if self.folder.exists(f"{name}.{file_format}")
            ),
            None,
        )

    def location(self, name: str) -> str:
        if file_format := self._format(name):
            return f"{self.folder.path}/{name}.{file_format}"
        raise FileNotFoundError(f"Nothing has landed as {name} in {self.folder.path}.")

    def table(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        return _load(self.spark.read, name, self.location(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all available landing tables, keyed by name."""
        return {name: self.table(name) for name in SCHEMAS if self._format(name)}

    def file_stamps(self, name: str) -> dict[str, str]:
        """Map each of a table's file paths to a fingerprint (modification time and size) without opening the files."""
        files = self.spark.read.format("binaryFile").load(self.location(name))
        fingerprints = files.select(
            "path", F.concat_ws(" ", F.unix_micros("modificationTime"), "length")
        )
        return dict(
            zip(*(column.to_pylist() for column in fingerprints.toArrow().columns))
        )

    def rows_in(
        self, name: str, paths: Sequence[str], merge_schema: bool = False
    ) -> DataFrame:
        """Read the given files of a table. With ``merge_schema``, undeclared Parquet columns are preserved."""
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        file_format = self._format(name)
        if merge_schema and file_format == "parquet" and paths:
            return self.spark.read.option("mergeSchema", True).parquet(*escaped_paths)
        return self.spark.read.load(
            escaped_paths, file_format, SCHEMAS[name], **FORMAT_OPTIONS[file_format]
        )

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a landing table as a stream, passing ``options`` to Spark's file source."""
        # The file source requires a directory or a glob, and this glob also matches a single file.
        folder, _, suffix = self.location(name).rpartition(name)
        return _load(
            self.spark.readStream.options(**options),
            name,
            f"{folder}{{{name}}}{suffix}",
        )

    def texts(self, feed: str) -> DataFrame:
        """Read a feed's UTF-8 text downloads."""
        return self.current(feed, TEXT_FILES).drop("serial")

    def responses(self, feed: str, with_serial: bool = False) -> DataFrame:
        """Read a feed's API and web page responses. ``serial`` increases in arrival order."""
        responses = self.current(feed, API_RESPONSES)
        return responses if with_serial else responses.drop("serial")

    def binaries(self, feed: str) -> DataFrame:
        """Read a feed's downloads as bytes."""
        return self.current(feed, BINARY_FILES).drop("serial")

    def latin1_texts(self, feed: str) -> DataFrame:
        """Read a feed's downloads and decode them as ISO-8859-1."""
        return self.binaries(feed).withColumn(
            "payload", F.decode("payload", "ISO-8859-1")
        )

    def downloads(self, log: DownloadLog) -> DataFrame:
        """Read a full download log, including superseded rows.

        The columns are ``feed``, ``source``, ``payload``, ``serial`` and ``fetched_at``.
        """
        return self.table(log.table).withColumnsRenamed(
            {log.source: "source", log.serial: "serial"}
        )

    def current(self, feed: str, log: DownloadLog) -> DataFrame:
        """Return the latest download for each source in a feed, with its ``serial``."""
        if self.folder.exists(feed):
            files = read_files_recursively(self.spark, f"{self.folder.path}/{feed}")
            if self.fetched_before:
                files = files.filter(
                    F.col("serial")
                    < (self.fetched_before - EPOCH) // datetime.resolution
                )
            return files if log in (BINARY_FILES, GRIB_FILES) else unpack_bundles(files)
        downloads = self.downloads(log).filter(F.col("feed") == feed)
        if self.fetched_before:
            downloads = downloads.filter(
                F.col("fetched_at") < moment(self.fetched_before)
            )
        # Find the small set of superseded IDs without reading payloads.
        latest_ids = downloads.groupBy("source").agg(F.max("serial").alias("serial"))
        superseded_ids = downloads.select("serial").join(
            latest_ids, "serial", "left_anti"
        )
        return exclude_values(
            downloads.select("source", "payload", "serial"), superseded_ids
        )


def _load(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    file_format = path.rpartition(".")[2]
    return reader.load(path, file_format, SCHEMAS[name], **FORMAT_OPTIONS[file_format])


def read_files_recursively(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a directory as ``source`` (relative path) and ``payload`` (bytes)."""
    root = Folder(spark, path).path
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Take the path from the file metadata so that filters on it prune files without opening them.
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files.select(
        F.substr(file_path, F.lit(len(root) + 2)).alias("source"),
        F.col("content").alias("payload"),
        F.unix_micros("modificationTime").alias("serial"),
    )


def usable(downloads: DataFrame) -> DataFrame:
    """Filter out failed text downloads."""
    return downloads.filter(~is_failed_download())

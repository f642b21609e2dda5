"""Shared fixtures for the Spark session and the landing directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_landing import edge_case_tables
from tests.support import write_landing
from wattlake.session import local_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="which folder below TEST_DATA_DIR holds the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any step that depends on the session time zone.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    final_time_zone = session.conf.get("spark.sql.session.timeZone")
    session.stop()
    assert final_time_zone == settings["spark.sql.session.timeZone"]


@pytest.fixture
def wide_shuffles(spark):
    """Disable coalescing of small shuffle partitions and small files, and yield the shuffle partition count."""
    num_partitions = 24
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.openCostInBytes": "128m",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield num_partitions
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def _sample_dir(config):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def sample_dir(request):
    """The folder of the sample tables. Tests that need it are skipped if there is none."""
    return _sample_dir(request.config)


@pytest.fixture(scope="session")
def landing_dirs(request, tmp_path_factory):
    """Return the landing directories by name: ``sample``, ``awkward`` (handwritten edge cases) and ``empty``."""

    class LandingDirs(dict):
        def __missing__(self, name):
            return {"sample": _sample_dir(request.config)}[name]

    return LandingDirs(
        awkward=write_landing(tmp_path_factory.mktemp("awkward"), **edge_case_tables()),
        empty=write_landing(tmp_path_factory.mktemp("empty")),
    )

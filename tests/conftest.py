"""Shared Spark session and data folder fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from changefeed.catalog import get_queries
from changefeed.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from changefeed.session import build_session, session_settings
from changefeed.sources.scratch import release_scratch
from changefeed.sources.tables import TABLE_SCHEMAS
from changefeed.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_data_folder
from tests.comparing import collect_sorted_rows

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST, to verify that no result depends on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The remaining settings only speed up the tests: all queries share the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session
        release_scratch(session)


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcasts and partition coalescing, and treat most keys as hot."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "5",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the folder that holds the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    ).create()


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a named query on the given rows, with all other tables empty."""

    def run_query(name, **tables):
        folder = write_data_folder(
            tmp_path_factory.mktemp("data"), **dict.fromkeys(TABLE_SCHEMAS, ()) | tables
        )
        return collect_sorted_rows(get_queries()[name](spark, folder))

    return run_query

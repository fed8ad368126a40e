"""Shared fixtures. TEST_DATA_DIR is the directory containing sample data at several scales."""

import os
import re
from itertools import takewhile
from pathlib import Path

import pytest

from helpgauge.operators.sizing import SLICE_ROWS_SETTING, SMALL_BYTES_SETTING
from helpgauge.session import start_session
from helpgauge.sources.folders import Folder
from tests.awkward_data import write_edge_case_tables

# Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.log.level": "OFF",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths, with only a few rows per slice."""
    configure({SMALL_BYTES_SETTING: -1, SLICE_ROWS_SETTING: 12})


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def executed_plans(spark, configure):
    """Return a function that lists the plans executed since its last call, as node descriptions."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids_after(after_id):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        descending_ids = (
            execution.executionId()
            for execution in as_list(status_store.executionsList().reverse())
        )
        return takewhile(lambda execution_id: execution_id > after_id, descending_ids)

    def get_new_plans():
        nonlocal last_seen_id
        new_ids = sorted(get_execution_ids_after(last_seen_id))
        last_seen_id = max(new_ids, default=last_seen_id)
        return [
            [
                node.desc()
                for node in as_list(status_store.planGraph(execution_id).allNodes())
            ]
            for execution_id in new_ids
        ]

    last_seen_id = next(get_execution_ids_after(-1), -1)
    return get_new_plans


@pytest.fixture
def file_scans(executed_plans):
    """Return a function that lists the directories scanned since its last call, once per scan."""

    def get_scanned_paths():
        nodes = (node for plan in executed_plans() for node in plan)
        matches = (re.search(r"^FileScan .*? paths\)\[(.*?)\]", node) for node in nodes)
        return [path for match in matches if match for path in match[1].split(", ")]

    return get_scanned_paths


@pytest.fixture
def home(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the data folder sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

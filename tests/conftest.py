import os
from pathlib import Path

import pytest

from tallywright.session import build_session
from tallywright.sources.local import create_local_dataframe
from tests import awkward_inputs
from tests.support import LARGE_INPUT_CONF, settings


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallywright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Tune for thousands of tiny queries: small memory pages and fast JIT compilation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test twice: with the default config, and with the large-input code paths forced."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_inputs.write(
        tmp_path_factory.mktemp("awkward"), awkward_inputs.awkward_rows
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return awkward_inputs.write(
        tmp_path_factory.mktemp("bare"), awkward_inputs.one_bare_row
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_inputs.write(tmp_path_factory.mktemp("empty"), lambda table: [])

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardsieve.operators.skew import MIN_PIECE_ROWS_SETTING
from cardsieve.session import build_session
from tests.awkward import write_edge_case_folder
from tests.support import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "cardsieve-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            # Use an unusual UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot, so that small inputs exercise skew handling."""
    with session_setting(spark, MIN_PIECE_ROWS_SETTING, "1"):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))

"""Shared fixtures: the Spark session and the sample and synthetic data folders used by most tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowwarden.functions.signing import SECRET_VARIABLE
from flowwarden.operators.joins import BROADCAST_SETTING
from flowwarden.operators.timeouts import HOT_KEY_SETTING
from flowwarden.session import SHARED_FOLDER_SETTING, build_session
from tests.support import made_up

# Forces a few hundred rows through the large-table code paths: many partitions, many Arrow batches,
# hot keys and no broadcasts. Results must not depend on the session time zone either.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "0",
    HOT_KEY_SETTING: "80",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that serves as sample data",
    )
    parser.addoption(
        "--data-seed", type=int, default=1, help="the seed of the made-up data"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On a local disk, the default manager starts several processes for every checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def signing_secret(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setenv(SECRET_VARIABLE, made_up.SECRET)


@pytest.fixture
def session_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(session_setting: Callable[[str, str], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        session_setting(key, value)


@pytest.fixture(scope="session")
def sample_data(pytestconfig: pytest.Config) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--sample"))


@pytest.fixture(scope="session")
def made_up_data(
    spark: SparkSession,
    pytestconfig: pytest.Config,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    folder = tmp_path_factory.mktemp("made_up")
    made_up.write_all_tables(folder, pytestconfig.getoption("--data-seed"))
    return str(folder)


@pytest.fixture(params=["sample", "made_up"])
def data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample data (default config) and the synthetic data (`LARGE_DATA_CONF`)."""
    if request.param == "made_up":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")

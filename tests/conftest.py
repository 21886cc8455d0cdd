import os
from contextlib import chdir
from pathlib import Path

import pytest

from tallyhouse.session import build_local_session
from tests.odd_bank import write_empty_bank, write_edge_case_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so Python workers cannot import the library, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        return build_local_session(
            cores=4, memory="4g", settings={"spark.stage.maxConsecutiveAttempts": "50"}
        )


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / name)


@pytest.fixture(scope="session")
def sample_bank() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_bank() -> str:
    """Return the path to a dataset with enough customers to measure model accuracy."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    return write_edge_case_bank(tmp_path_factory.mktemp("odd_bank"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_empty_bank(tmp_path_factory.mktemp("empty_bank"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

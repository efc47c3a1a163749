"""Fixtures shared by all tests."""

import os
import uuid
from pathlib import Path

import pytest

from ledgerfold.banking.feeds import FEEDS
from ledgerfold.banking.settings import Settings
from ledgerfold.operators.timeline import HOT_KEY_ROWS_SETTING
from ledgerfold.plans.extract import RUN_CLOCK
from ledgerfold.session import build_session
from tests import awkward
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession. Its time zone is deliberately far from UTC, as no result may depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    """Write a small edge-case extract (ties, nulls and boundary values) that violates no fail rule."""
    return awkward.write_extract(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_timeline(request, spark):
    """Run a test twice: with default settings, and treating every key with more than two rows as a hot key."""
    with session_settings(
        spark, {HOT_KEY_ROWS_SETTING: "2"} if request.param == "sliced keys" else {}
    ):
        yield


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return settings for a new warehouse with landing directories at `tmp_path/<feed>`."""
    for feed in FEEDS:
        (tmp_path / feed.name).mkdir()
    return Settings(
        storage=str(tmp_path / "tables"),
        checkpoints=str(tmp_path / "progress"),
        sources={feed.name: str(tmp_path / feed.name) for feed in FEEDS},
        namespace=f"test_{uuid.uuid4().hex}",
        clock=RUN_CLOCK,
    )

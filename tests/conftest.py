import os
from pathlib import Path

import pytest

from forecourt.operators import joins
from forecourt.plans.loads import screening
from forecourt.session import create_session
from forecourt.sources.folder import TableFolder
from forecourt.sources.layer import Layer
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import LARGE_DATA_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture
def stored(spark, awkward_folder):
    return TableFolder(spark, awkward_folder)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def as_if_large(spark):
    """Disable small-data optimisations so that test inputs use the large-scale code paths."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def as_if_skewed(as_if_large, monkeypatch):
    """Also lower thresholds so that a few rows trigger the hot-key and many-conflicts paths."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLE_HITS", 2)
    monkeypatch.setattr(screening, "MAX_LISTED_CONFLICTS", 0)

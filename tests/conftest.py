import os
from pathlib import Path

import pytest

from shelfsync.session import start_session
from shelfsync.storage.scratch import release_scratch
from tests.awkward_catalog import generate_edge_case_tables
from tests.support import number, write_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST starts in this time zone on 2025-03-09, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample catalogs sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_catalog(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_catalog(
        tmp_path_factory.mktemp("empty"), organizations=[], record_statuses=[]
    )


@pytest.fixture
def catalog(tmp_path):
    """Return a factory that writes a catalog of bibs 1-9. Control numbers default to the bib id."""

    def make_catalog(items=(), numbers=(), **tables) -> str:
        numbers_by_bib = {bib_id: [bib_id] for bib_id in range(1, 10)} | dict(numbers)
        return write_catalog(
            tmp_path / "catalog",
            bibs=[(bib_id,) for bib_id in range(1, 10)],
            control_numbers=[
                (bib_id, number(value))
                for bib_id in numbers_by_bib
                for value in numbers_by_bib[bib_id]
            ],
            item_records=items,
            **tables,
        )

    return make_catalog

"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from redress.operators.lexicon import Lexicon
from redress.session import build_session
from tests.helpers import make_table_df
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            # A half-hour offset with daylight saving exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic cluster plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def lexicon(spark) -> Lexicon:
    # The abusive words are made up for the test.
    term_lists = {
        ("EN", "stop"): ["the", "is", "my", "a", "a", "me", "grobbled", None],
        ("FR", "stop"): ["le", "est", "me", "une", "été"],
        ("ES", "stop"): ["el", "me"],
        ("HI", "stop"): ["है"],
        ("EN", "abuse"): ["grobble", "Snarf", "wump a", "it's${x}\\", "", None],
        ("HI", "abuse"): ["टोर्बोझा"],
    }
    entries = [
        {"term": term, "lang": lang, "kind": kind}
        for (lang, kind), terms in term_lists.items()
        for term in terms
    ]
    return Lexicon(make_table_df(spark, "lexicon", entries))

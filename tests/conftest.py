"""A shared Spark session, and fixtures that exercise the large-scale code paths on small datasets."""

from __future__ import annotations

import pytest

from tastegraph import build_session
from tastegraph.operators import evidence, top_lists
from tastegraph.plans import skew
from tastegraph.plans.alternating import blocks
from tastegraph.plans.dense import search
from tastegraph.plans.sparse import tiles
from tastegraph.sources import keyed
from tests.service_tables import append_rows, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a data directory with small tables of edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        append_rows(folder, name, rows)
    return str(folder)


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Simulate large data by disabling automatic broadcast joins and lowering the hot-key and task size thresholds."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(tiles, "TILE_ENTRIES", 600)
    monkeypatch.setattr(tiles, "RECORD_ENTRIES", 16)
    monkeypatch.setattr(evidence, "SHORT_PROFILE", 8)
    monkeypatch.setattr(top_lists, "SPARE_FILL", 1)
    monkeypatch.setattr(search, "MIN_CELL_SIZE", 8)
    monkeypatch.setattr(search, "QUERIES_PER_SHARE", 10)
    monkeypatch.setattr(blocks, "BLOCK_SUMS", 6_600)
    monkeypatch.setattr(keyed, "FILTER_KEYS", 3)


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request):
    """Run a test once with the default settings and once with :func:`as_if_large`."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")

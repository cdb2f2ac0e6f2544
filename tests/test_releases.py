"""Tests for serving recommendation requests during a model version cutover."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tastegraph import FactorModel, FactorSettings
from tastegraph.jobs.sql_parts import pairs
from tastegraph.operators import factor_model
from tastegraph.operators.factorization import train_factors
from tastegraph.operators.releases import ModelReleases
from tastegraph.sources.tables import stream_table
from tastegraph.streaming.serving import VersionedListRequests
from tests.samples import make_df, collect_sorted_rows
from tests.service_tables import append_rows

BEFORE = datetime(2024, 12, 30)
MOMENT = datetime(2024, 12, 31)
AFTER = datetime(2025, 1, 1)


def make_single_pair_model(spark, score):
    vectors = [("user", 1, 1, [1.0]), ("item", 10, 1, [score])]
    return FactorModel(
        make_df(spark, vectors, factor_model.FACTORS_SCHEMA),
        FactorSettings(n_factors=1),
    )


@pytest.fixture
def stream(spark, tmp_path, set_conf):
    """Return a request stream with version 1 published (score 1.0) and version 2 scheduled but unpublished."""
    set_conf("spark.sql.shuffle.partitions", "2")
    releases = ModelReleases(spark, str(tmp_path / "models"))
    releases.publish(make_single_pair_model(spark, 1.0))
    releases.announce(2, MOMENT)
    return VersionedListRequests(
        releases,
        make_df(spark, [(10, "Ten")], "item_id long, title string"),
        str(tmp_path),
    )


def append_list_requests(data_dir, *requests):
    append_rows(
        data_dir,
        "list_requests",
        [
            (request_id, "1", 1, None, requested_at)
            for request_id, requested_at in requests
        ],
    )


def answers(stream):
    return collect_sorted_rows(stream.result(), "request_id", "version", "score")


def test_running_stream_loads_new_release_and_ignores_partially_saved_model(
    spark, stream, tmp_path, monkeypatch
):
    def interrupt_write(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(factor_model, "write_metadata", interrupt_write)
        stream.releases.publish(make_single_pair_model(spark, 9.0))
    append_list_requests(tmp_path, (1, BEFORE), (2, MOMENT), (3, None))
    query = stream.start(
        stream_table(spark, str(tmp_path), "list_requests"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert answers(stream) == [(1, 1, 1.0), (3, 1, 1.0)]
        ModelReleases(spark, str(tmp_path / "models")).publish(
            make_single_pair_model(spark, 2.0)
        )
        append_list_requests(tmp_path, (2, MOMENT), (4, AFTER), (5, BEFORE))
        query.processAllAvailable()
    finally:
        query.stop()
    assert answers(stream) == [
        (1, 1, 1.0),
        (2, 2, 2.0),
        (3, 1, 1.0),
        (4, 2, 2.0),
        (5, 1, 1.0),
    ]


def test_release_between_failure_and_replay_does_not_duplicate_responses(
    spark, stream, tmp_path, monkeypatch
):
    append_list_requests(tmp_path, (1, BEFORE), (2, AFTER))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedListRequests, "_answers")
        stream.catch_up(stream_table(spark, str(tmp_path), "list_requests"))
    stream.releases.publish(make_single_pair_model(spark, 2.0))
    for _ in range(2):
        stream.catch_up(stream_table(spark, str(tmp_path), "list_requests"))
        assert answers(stream) == [(1, 1, 1.0), (2, 2, 2.0)]


def test_release_schedule_is_append_only(spark, tmp_path):
    releases = ModelReleases(spark, str(tmp_path))
    releases.announce(2, MOMENT)
    releases.announce(2, MOMENT.replace(tzinfo=UTC))
    for version, effective_at in [(2, AFTER), (3, BEFORE), (4, AFTER)]:
        with pytest.raises(ValueError, match="doesn't follow"):
            releases.announce(version, effective_at)
    assert releases.moments() == {2: MOMENT}
    with pytest.raises(KeyError):
        releases.model(2)

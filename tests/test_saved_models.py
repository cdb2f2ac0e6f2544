"""Tests that lookups on a saved model prune files without changing the results."""

import random
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tastegraph import FactorModel, FactorSettings, Kind, NeighborhoodModel
from tastegraph.cli import main
from tastegraph.operators import evidence, top_lists
from tastegraph.operators.factor_model import FACTORS_SCHEMA
from tastegraph.plans.dense import search
from tastegraph.sources import keyed
from tests import brute_force
from tests.samples import make_df, make_ratings_df, collect_sorted_rows

K = 4
PAIRS_SCHEMA = "user_id long, item_id long"
_RNG = random.Random(0)
CLUSTERED_RATINGS = {
    (user, user // 10 * 10 + _RNG.randrange(12)): float(_RNG.randint(1, 5))
    for user in [*range(300)] * 4
}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Return a directory containing a user-based model and a factor model, each saved as many small files."""
    models_dir = tmp_path_factory.mktemp("saved")
    rng = np.random.default_rng(0)
    vectors = [
        (kind, entity_id, 1, rng.normal(size=2).tolist())
        for kind in Kind
        for entity_id in range(1_500)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed, "estimated_bytes", lambda _: 16 * keyed.FILE_BYTES)
        patch.setattr(search, "MIN_CELL_SIZE", 8)
        NeighborhoodModel.train_into(
            str(models_dir / "users"),
            make_ratings_df(spark, CLUSTERED_RATINGS),
            Kind.USER,
            K,
        )
        FactorModel(
            make_df(spark, vectors, FACTORS_SCHEMA), FactorSettings(n_factors=2)
        ).save(str(models_dir / "factors"))
    return models_dir


@pytest.fixture
def opened(monkeypatch):
    """Return a function that counts the files scanned per table, and make full table scans fail."""
    scanned_files = set()
    original_read = keyed.RangePartitionedTable._read

    def spy_read(table, file_indices):
        df = original_read(table, file_indices)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(keyed.RangePartitionedTable, "_read", spy_read)
    monkeypatch.delattr(keyed.RangePartitionedTable, "rows")
    return lambda: Counter(Path(file).parent.name for file in scanned_files)


def test_single_id_lookup_scans_only_matching_files(spark, saved, opened, tmp_path):
    main(
        [
            "lookup",
            "--model",
            str(saved / "users"),
            "--id",
            "155",
            "--output",
            str(tmp_path / "held"),
        ]
    )
    neighbors_by_id = brute_force.neighbors(CLUSTERED_RATINGS, Kind.USER, K)
    entries = [
        (a, b, weight / 1e9, rank)
        for a in neighbors_by_id
        for rank, (b, weight) in enumerate(neighbors_by_id[a], 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "held"))) == [
        *sorted((a, "neighbor", b, *rest) for a, b, *rest in entries if a == 155),
        *sorted((b, "neighbor_of", a, *rest) for a, b, *rest in entries if b == 155),
        *sorted(
            (user, "rating", item, rating, None)
            for (user, item), rating in CLUSTERED_RATINGS.items()
            if user == 155
        ),
    ]
    assert opened() <= Counter(vectors=2, similarities=1, neighbor_of=2)

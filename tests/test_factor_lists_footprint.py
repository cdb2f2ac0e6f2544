"""Tests that factor model top-N searches remove their intermediate tables from disk."""

from pathlib import Path

import numpy as np
import pytest

from tastegraph import FactorSettings, Kind
from tastegraph.operators.factor_model import FACTORS_SCHEMA, FactorModel
from tastegraph.plans.dense import search
from tastegraph.plans.scratch import ensure_checkpoint_folder
from tests.samples import make_df, make_ratings_df

N_IDS = 40


@pytest.fixture
def model(spark, monkeypatch):
    """Build a model whose random user and item vectors each span several index cells."""
    monkeypatch.setattr(search, "MIN_CELL_SIZE", 8)
    rng = np.random.default_rng(0)
    vectors = [
        (kind.value, entity_id, 1, rng.normal(size=5).tolist())
        for kind in Kind
        for entity_id in range(N_IDS)
    ]
    ratings = make_ratings_df(
        spark, {(entity_id, entity_id): 5.0 for entity_id in range(N_IDS)}
    )
    return FactorModel(
        make_df(spark, vectors, FACTORS_SCHEMA), FactorSettings(), ratings
    )


def list_intermediate_tables(spark):
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    return [
        table
        for prefix in ("first-cells", "routes", "seen")
        for table in checkpoint_dir.glob(f"{prefix}-*")
    ]


def test_saved_model_recommendations_clean_up_intermediate_tables(
    spark, model, tmp_path
):
    model.save(str(tmp_path))
    assert (
        FactorModel.load(spark, str(tmp_path)).recommend_items(3).count() == 3 * N_IDS
    )
    assert not list_intermediate_tables(spark)


def test_similar_item_search_cleans_up_intermediate_tables(spark, model):
    assert (
        model.most_similar(Kind.ITEM, 3).filter("id <> neighbor_id").count()
        == 3 * N_IDS
    )
    assert not list_intermediate_tables(spark)


def test_approximate_recommendations_clean_up_intermediate_tables(spark, model):
    assert model.recommend(Kind.USER, 15, approximate=True).count() == 15 * N_IDS
    assert not list_intermediate_tables(spark)

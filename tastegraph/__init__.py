"""Collaborative filtering on Spark: neighbourhood and factor models over tables of user and item ratings."""

from tastegraph.operators.factor_model import FactorModel
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import FactorSettings, Solver
from tastegraph.operators.neighborhood import NeighborhoodModel
from tastegraph.operators.recommender import Recommender
from tastegraph.operators.refresh import refresh_factors
from tastegraph.operators.releases import ModelReleases
from tastegraph.operators.similarity import Metric
from tastegraph.operators.splitting import Splits
from tastegraph.plans.scratch import scratch_scope
from tastegraph.session import build_session
from tastegraph.sources.text import TextOptions, read_catalog_files, read_rating_files

__all__ = [
    "FactorModel",
    "FactorSettings",
    "Kind",
    "Metric",
    "ModelReleases",
    "NeighborhoodModel",
    "Recommender",
    "Solver",
    "Splits",
    "TextOptions",
    "build_session",
    "read_catalog_files",
    "read_rating_files",
    "refresh_factors",
    "scratch_scope",
]

"""Alternating least squares (ALS) training and hyperparameter tuning for factor models."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.errors import root_mean_square
from tastegraph.operators.factor_model import FACTORS_SCHEMA, FactorModel
from tastegraph.operators.kinds import Kind
from tastegraph.operators.least_squares import DEFAULT_SETTINGS, FactorSettings, Solver
from tastegraph.operators.splitting import TEST, TRAIN, VALIDATION, Splits
from tastegraph.operators.statistics import degrees
from tastegraph.operators.stepwise import fit_stepwise
from tastegraph.plans.parallel import union_fits
from tastegraph.plans.scratch import ensure_checkpoint_folder, materialize
from tastegraph.plans.skew import lookup

# MLlib processes each block of ratings in a single task and never splits an id's ratings across blocks.
BLOCK_RATINGS = 5_000_000
# Both values affect MLlib's initialisation, so they are fixed rather than scaled with the data size.
MLLIB_BLOCKS, NUMBERING_BUCKETS = 10, 4_093
CHECKPOINT_INTERVAL = 10
_LARGEST_INT = 2**31 - 1

logger = logging.getLogger(__name__)


def train_factors(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Train a factor model on materialized, deduplicated ratings. Results are reproducible across clusters."""
    if ratings.isEmpty():
        return FactorModel(
            ratings.sparkSession.createDataFrame([], FACTORS_SCHEMA), settings, ratings
        )
    return (
        fit_stepwise(ratings, settings)
        if settings.solver == Solver.STEPWISE
        else _fit_with_mllib(ratings, settings)
    )


def grid_search(splits: Splits, param_grid: Sequence[FactorSettings]) -> DataFrame:
    """Compute train and validation RMSE for each configuration in ``param_grid``.

    ``best`` flags the lowest validation RMSE, with ties broken in favour of the simpler model.
    """
    train_error, validation_error = (
        F.when(F.col("split") == split, F.col("score") - F.col("rating"))
        for split in (TRAIN, VALIDATION)
    )

    def fit_and_evaluate(settings: FactorSettings) -> DataFrame:
        scored = train_factors(splits.train, settings).score_pairs(
            splits.ratings.filter(F.col("split") != TEST)
        )
        return scored.agg(
            F.lit(settings.n_factors).alias("n_factors"),
            F.lit(float(settings.penalty)).alias("penalty"),
            F.count(validation_error).alias("n_scored"),
            root_mean_square(train_error).alias("train_rmse"),
            root_mean_square(validation_error).alias("validation_rmse"),
        )

    # An unpartitioned window is safe here because there is only one row per configuration.
    rank = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("validation_rmse"), "n_factors", "penalty")
    )
    return union_fits(splits.train, fit_and_evaluate, param_grid).withColumn(
        "best", rank == 1
    )


def _fit_with_mllib(ratings: DataFrame, settings: FactorSettings) -> FactorModel:
    ensure_checkpoint_folder(ratings.sparkSession)
    n_blocks = settings.n_blocks or MLLIB_BLOCKS
    indexed_ids = materialize(_numbered(degrees(ratings)), "numbered-ids")
    max_index, max_degree, total_degree = indexed_ids.agg(
        F.max("number"), F.max("n_ratings"), F.sum("n_ratings")
    ).first()
    if max_index > _LARGEST_INT:
        raise ValueError(
            "MLlib can't number this many ids in 32 bits; train with solver='stepwise'"
        )
    if max_degree > BLOCK_RATINGS:
        logger.warning(
            "One task will hold an id's %d ratings; solver='stepwise' spreads them",
            max_degree,
        )
    if (block_size := total_degree // (2 * n_blocks)) > BLOCK_RATINGS:
        logger.warning(
            "Each task will hold %d ratings; raise n_blocks, or train with solver='stepwise'",
            block_size,
        )

    id_maps = {kind: indexed_ids.filter(F.col("kind") == kind.value) for kind in Kind}
    indexed_ratings = ratings
    for kind in Kind:
        id_map = id_maps[kind].select(
            F.col("id").alias(kind.column),
            F.col("number").cast("int").alias(kind.value),
        )
        indexed_ratings = lookup(
            indexed_ratings, id_map, kind.column, skewed_like=ratings
        )
    als_model = ALS(
        rank=settings.n_factors,
        maxIter=settings.iterations,
        regParam=settings.penalty,
        seed=settings.seed,
        userCol=Kind.USER.value,
        itemCol=Kind.ITEM.value,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=CHECKPOINT_INTERVAL,
    ).fit(indexed_ratings)
    als_factors = {Kind.USER: als_model.userFactors, Kind.ITEM: als_model.itemFactors}
    factors_by_kind = {
        kind: als_factors[kind].toDF("number", "factors").join(id_maps[kind], "number")
        for kind in Kind
    }
    return FactorModel.from_sides(
        factors_by_kind, dataclasses.replace(settings, n_blocks=n_blocks), ratings
    )


def _numbered(ids: DataFrame) -> DataFrame:
    """Add ``number``, a 32-bit surrogate key that is unique within each kind.

    Each hash bucket is numbered independently, using the bucket count as the stride.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(NUMBERING_BUCKETS))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("kind", bucket).orderBy("id"))
        .cast("long")
        - 1
    )
    return ids.withColumn("number", index_in_bucket * NUMBERING_BUCKETS + bucket)

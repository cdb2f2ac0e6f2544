"""Baseline predictors for benchmarking a recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.errors import root_mean_square
from tastegraph.operators.kinds import Kind
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import lookup, repeated_lookup

# Iterations between checkpoints to a scratch table. A deeper plan saves writes but increases planning time.
ITERATIONS_PER_CHECKPOINT = 2


def evaluate_mean_predictors(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return ``n_total``, ``n_fallback`` and ``rmse`` per ``model``: "global_mean", "user_mean" and "item_mean".

    An id with no training ratings falls back to the global mean.
    """
    global_mean = F.lit(_mean_rating(train)).cast("double")
    predictions = held_out.withColumn("global_mean", global_mean)
    fallback_counts = {"global_mean": F.lit(0).cast("long")}
    for kind in Kind:
        means = train.groupBy(kind.column).agg(F.avg("rating").alias(f"{kind}_mean"))
        predictions = lookup(
            predictions, means, kind.column, "left", skewed_like=held_out
        )
        fallback_counts[f"{kind}_mean"] = F.count_if(F.col(f"{kind}_mean").isNull())
    metrics = (
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("n_total"),
            n_fallback.alias("n_fallback"),
            root_mean_square(F.coalesce(model, global_mean) - F.col("rating")).alias(
                "rmse"
            ),
        )
        for model, n_fallback in fallback_counts.items()
    )
    return predictions.agg(F.array(*metrics).alias("rows")).select(F.inline("rows"))


def fit_biases(
    ratings: DataFrame, iterations: int = 20, penalty: float = 0.1
) -> DataFrame:
    """Fit user and item biases relative to the mean rating, returning ``kind``, ``id``, ``n_ratings`` and ``bias``.

    Biases start at zero. Each iteration updates the item biases and then the user biases, each as the mean
    residual after subtracting the other side's bias, divided by ``1 + penalty`` for regularization.
    """
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, not {iterations}")
    centred = ratings.withColumn(
        "rating", F.col("rating") - F.lit(_mean_rating(ratings))
    )
    n_ratings = F.count("*").alias("n_ratings")
    bias = (F.avg(F.col("rating") - F.col("bias")) / (1 + penalty)).alias("bias")

    user_biases = ratings.select("user_id", F.lit(0.0).alias("bias")).distinct()
    with repeated_lookup(centred, "user_id") as join_users, repeated_lookup(
        centred, "item_id"
    ) as join_items:
        for iteration in range(iterations):
            if (
                iteration
                and (iterations - 1 - iteration) % ITERATIONS_PER_CHECKPOINT == 0
            ):
                user_biases = materialize(user_biases, "user-biases")
            item_biases = (
                join_users(user_biases.select("user_id", "bias"))
                .groupBy("item_id")
                .agg(n_ratings, bias)
            )
            user_biases = (
                join_items(item_biases.select("item_id", "bias"))
                .groupBy("user_id")
                .agg(n_ratings, bias)
            )
        all_biases = item_biases.select(Kind.ITEM.label, "*").union(
            user_biases.select(Kind.USER.label, "*")
        )
        return materialize(all_biases.toDF("kind", "id", "n_ratings", "bias"), "biases")


def _mean_rating(ratings: DataFrame) -> float | None:
    return ratings.agg(F.avg("rating")).first()[0]

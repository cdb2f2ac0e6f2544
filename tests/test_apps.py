"""End-to-end tests for the applications and CLI, using text file inputs."""

import pytest

from tastegraph import FactorSettings, Kind, TextOptions
from tastegraph.apps import evaluate_from_text, recommend_from_text
from tastegraph.cli import main
from tastegraph.sources.text import MalformedLineError
from tests import brute_force
from tests.factor_checks import assert_best_lists, collect_vectors
from tests.samples import (
    TINY_RATINGS,
    make_df,
    make_low_rank_ratings,
    make_ratings_df,
    collect_sorted_rows,
)

RATINGS = make_low_rank_ratings(n_users=20, n_items=15)


def write_ratings(path, ratings):
    lines = [f"{user}\t{item}\t{rating}\t0" for (user, item), rating in ratings.items()]
    path.write_text("\n".join(["user\titem\trating", *lines]))
    return str(path)


@pytest.fixture
def ratings_path(tmp_path):
    return write_ratings(tmp_path / "ratings.tsv", RATINGS)


@pytest.fixture
def catalog_path(tmp_path):
    (tmp_path / "items.txt").write_text(
        "".join(f"{item}|Film {item}|x\n" for item in range(15))
    )
    return str(tmp_path / "items.txt")


def test_one_model_serves_user_and_item_requests(spark, ratings_path, catalog_path):
    rows = [
        (1, "1", 3, None),
        (1, "1", 3, None),
        (2, "2", 9, 4),
        (3, "3", 3, 4),
        (4, "1", 777, 4),
        (5, "2", 3, None),
    ]
    requests = make_df(
        spark, rows, "request_id long, choice string, user_id long, item_id long"
    )
    result = recommend_from_text(
        spark,
        ratings_path,
        catalog_path,
        requests,
        n=4,
        settings=FactorSettings(iterations=3),
    )
    assert result.counts == {"n_ratings": len(RATINGS), "n_users": 21, "n_items": 16}
    assert collect_sorted_rows(result.answers, "request_id") == 4 * [(1,)] + 4 * [(2,)]
    vectors = collect_vectors(result.model.factors)
    assert_best_lists(
        result.answers.filter("choice = '1'"), vectors, Kind.USER, 4, targets={3}
    )
    assert_best_lists(
        result.answers.filter("choice = '2' AND title = 'Film 4'"),
        vectors,
        Kind.ITEM,
        4,
        targets={4},
    )


def test_evaluation_reports_counts_and_scores_only_validation_split(
    spark, ratings_path
):
    result = evaluate_from_text(spark, ratings_path, ks=[2, 9])
    assert (
        sum(result.split_sizes.values()) == result.counts["n_ratings"] == len(RATINGS)
    )
    expected = [
        (kind, k, result.split_sizes["validation"]) for kind in Kind for k in (2, 9)
    ]
    assert collect_sorted_rows(result.errors, "kind", "k", "n_total") == expected
    with pytest.raises(MalformedLineError):
        evaluate_from_text(spark, ratings_path, options=TextOptions(strict=True))


def test_score_command_uses_model_saved_by_train_command(spark, tmp_path):
    model_path, requests_path, output_path = (
        str(tmp_path / name) for name in ("model", "requests", "scores")
    )
    make_ratings_df(spark, TINY_RATINGS).drop("rating").write.parquet(requests_path)
    main(
        [
            "train",
            "user",
            "--ratings",
            write_ratings(tmp_path / "tiny.tsv", TINY_RATINGS),
            "--k",
            "2",
            "--model",
            model_path,
        ]
    )
    main(
        [
            "score",
            "--model",
            model_path,
            "--requests",
            requests_path,
            "--output",
            output_path,
        ]
    )
    expected = [
        (*pair, score)
        for pair, score in brute_force.scores(TINY_RATINGS, "user", 2).items()
        if pair in TINY_RATINGS
    ]
    assert collect_sorted_rows(spark.read.parquet(output_path)) == sorted(expected)

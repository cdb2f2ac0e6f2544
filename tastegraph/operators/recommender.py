"""Base class and metadata persistence shared by all trained models."""

from __future__ import annotations

import json
from abc import abstractmethod
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators.kinds import Kind
from tastegraph.operators.ratings import PAIR_KEY
from tastegraph.plans.skew import lookup_by
from tastegraph.sources.filesystem import HadoopPath

FORMAT_VERSION = 1
METADATA_FILE = "metadata.json"


class Recommender(Model):
    """A trained model. ``transform(df)`` adds a ``score`` column and drops rows that cannot be scored."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self.spark = spark

    @abstractmethod
    def score_pairs(self, requests: DataFrame) -> DataFrame:
        """Add ``score`` to distinct rows with ``user_id`` and ``item_id``; null if the pair cannot be scored."""

    @abstractmethod
    def recommend(
        self,
        kind: Kind,
        n: int,
        targets: DataFrame | None = None,
        exclude_seen: bool = False,
    ) -> DataFrame:
        """Return the top ``n`` recommendations per id of ``kind``: the id, ``rank``, recommended id and ``score``.

        ``targets`` restricts the output to the ids it contains. ``exclude_seen`` excludes pairs that appear in
        the training data.
        """

    @abstractmethod
    def most_similar(
        self, kind: Kind, n: int, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` nearest neighbors per id of ``kind``: ``id``, ``rank``, ``neighbor_id``, ``similarity``."""

    def prepare_lists(self) -> None:
        """Precompute the data shared by later :meth:`recommend` calls so that it outlives their scratch scopes."""

    @abstractmethod
    def save(self, path: str, for_lists: bool = True) -> None:
        """Write the model to a new folder, in files keyed by id. An existing folder is never overwritten.

        ``for_lists`` also writes indexes for serving recommendations to a few ids without a full model scan. Disable
        it for a model that only scores pairs; the indexes do not affect results.
        """

    def recommend_items(
        self, n: int, users: DataFrame | None = None, exclude_seen: bool = False
    ) -> DataFrame:
        """Return the top ``n`` items for every user, or for each ``user_id`` in ``users``."""
        return self.recommend(Kind.USER, n, users, exclude_seen)

    def recommend_users(
        self, n: int, items: DataFrame | None = None, exclude_seen: bool = False
    ) -> DataFrame:
        """Return the top ``n`` users for every item, or for each ``item_id`` in ``items``."""
        return self.recommend(Kind.ITEM, n, items, exclude_seen)

    def predict(self, user_id: int, item_id: int) -> float:
        """Return the score of one user-item pair. Raises ``KeyError`` if the model cannot score it."""
        pair = self.spark.range(1).select(
            F.lit(user_id).cast("long").alias("user_id"),
            F.lit(item_id).cast("long").alias("item_id"),
        )
        score = (
            self._narrowed_to({Kind.USER: user_id, Kind.ITEM: item_id})
            .score_pairs(pair)
            .first()
            .score
        )
        if score is None:
            raise KeyError(f"The model can't score user {user_id} and item {item_id}")
        return score

    @abstractmethod
    def _narrowed_to(self, ids: dict[Kind, int]) -> Recommender:
        """Return the subset of the model needed to score one pair, using filters pushed down to the table scans."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = (
            self.score_pairs(dataset.select(*PAIR_KEY).distinct())
            .select(*PAIR_KEY, "score")
            .dropna()
        )
        return lookup_by(dataset, scored, PAIR_KEY).select(*dataset.columns, "score")


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is not empty."""
    if HadoopPath(spark, path).names():
        raise FileExistsError(
            f"{path} is not empty; save the model to a new folder, or as a new version"
        )


def write_metadata(
    spark: SparkSession, path: str, family: str, **settings: Any
) -> None:
    """Write the model's metadata. Call this last: a folder without metadata is an incomplete save and won't load."""
    metadata_json = json.dumps(
        {"family": family, "format_version": FORMAT_VERSION, **settings}
    )
    HadoopPath(spark, f"{path}/{METADATA_FILE}").publish(metadata_json)


def read_metadata(
    spark: SparkSession, path: str, family: str | None = None
) -> dict[str, Any]:
    """Read the metadata of the model at ``path``, validating its format version and, if given, its ``family``."""
    metadata_path = HadoopPath(spark, f"{path}/{METADATA_FILE}")
    if not metadata_path.exists():
        raise FileNotFoundError(f"{path} holds no completely saved model")
    metadata = json.loads(metadata_path.read_text())
    if metadata["format_version"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has format version {metadata['format_version']}, not {FORMAT_VERSION}"
        )
    if family not in (None, metadata["family"]):
        raise ValueError(
            f"{path} holds a {metadata['family']} model, not a {family} model"
        )
    return metadata

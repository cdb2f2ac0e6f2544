"""Versioned model releases and the schedule that determines which version serves each request."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators.estimators import load_model
from tastegraph.operators.recommender import Recommender
from tastegraph.sources.versions import VersionedFolder


class ModelReleases:
    """A registry of the model versions in ``folder``, numbered from 1, and their release schedule.

    A request is routed to a version by its event time only, not by its arrival time or by when training finishes. A
    version is therefore announced before its effective time and published whenever it is ready. Publishing is atomic:
    an interrupted save is never served. Earlier versions are retained for late-arriving requests. Another application
    may announce and publish while a stream reads the folder, but only one writer is supported at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._models = VersionedFolder(spark, f"{folder}/versions")
        self._schedule = VersionedFolder(spark, f"{folder}/schedule")

    def announce(self, version: int, effective_at: datetime) -> None:
        """Schedule the next ``version`` to take effect at ``effective_at`` (UTC if naive). This call is idempotent."""
        schedule = self.moments()
        if effective_at.tzinfo:
            effective_at = effective_at.astimezone(UTC).replace(tzinfo=None)
        if schedule.get(version) == effective_at:
            return
        if version != len(schedule) + 2 or effective_at <= schedule.get(
            version - 1, datetime.min
        ):
            raise ValueError(
                f"Version {version} at {effective_at} doesn't follow the schedule so far, {schedule}"
            )
        self._schedule.draft(version).commit(takes_over_at=effective_at.isoformat())

    def moments(self) -> dict[int, datetime]:
        """Return the effective time of each version, starting with version 2."""
        metadata_by_version = {
            entry.number: entry.read_notes() for entry in self._schedule.versions()
        }
        return {
            version: datetime.fromisoformat(metadata["takes_over_at"])
            for version, metadata in metadata_by_version.items()
        }

    def due_at(self, event_time: Column) -> Column:
        """Return the version in effect at ``event_time`` (UTC) under the current schedule. Nulls map to version 1."""
        start_times = F.lit(
            [start.isoformat() for start in self.moments().values()]
        ).cast("array<timestamp_ntz>")
        return F.size(F.filter(start_times, lambda start: start <= event_time)) + 1

    def publish(self, model: Recommender) -> int:
        """Save a model with its indexes as the next version, and return its number."""
        version = self._models.draft(self.n_published() + 1)
        model.save(version.path)
        version.commit()
        return version.number

    def n_published(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return latest.number if (latest := self._models.latest()) else 0

    def model(self, version: int) -> Recommender:
        """Load a published version without training, precomputing or writing anything."""
        paths = {
            published.number: published.path for published in self._models.versions()
        }
        if version not in paths:
            raise KeyError(f"Version {version} is not published")
        return load_model(self.spark, paths[version])

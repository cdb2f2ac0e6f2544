"""Versioned outputs stored in plain Parquet directories.

Each write goes to a new directory and becomes visible only once its commit marker exists. Readers therefore never
see an interrupted write, and nothing is ever overwritten. Each path supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegraph.plans.scratch import write_table
from tastegraph.sources.filesystem import HadoopPath

WHOLE = "whole"
CHANGES = "changes"
SINCE = "since"
# A table with more than this many live versions is compacted on its next write.
COMPACT_AFTER = 16
_COMMIT_MARKERS_FOLDER = "_committed"


@dataclass(frozen=True)
class Version:
    """A single write, named ``<number>.<scope>.<random>``. The scope is "whole", "changes" or "since<number>"."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        """The sequence number of this version."""
        return int(self.name.split(".")[0])

    @property
    def is_whole(self) -> bool:
        """Whether this is a full snapshot that supersedes all earlier versions."""
        return self.name.split(".")[1] == WHOLE

    @property
    def first_number(self) -> int:
        """The earliest version number that this version covers."""
        scope = self.name.split(".")[1]
        return (
            {WHOLE: 0, CHANGES: self.number}[scope]
            if scope.isalpha()
            else int(scope.removeprefix(SINCE))
        )

    @property
    def path(self) -> str:
        """The data directory of this version."""
        return f"{self.root}/{self.name}"

    def commit(self, **metadata: Any) -> None:
        """Commit this version atomically, with optional metadata."""
        self.marker().publish(json.dumps(metadata))

    def read_notes(self) -> dict[str, Any]:
        """Read the commit metadata."""
        return json.loads(self.marker().read_text())

    def marker(self) -> HadoopPath:
        """Return the path of the commit marker."""
        return HadoopPath(
            self.spark, f"{self.root}/{_COMMIT_MARKERS_FOLDER}/{self.name}"
        )


class VersionedFolder:
    """A directory of numbered versions of any artifact, such as a model's successive training runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        names = HadoopPath(self.spark, f"{self.path}/{_COMMIT_MARKERS_FOLDER}").names()
        return [
            Version(self.spark, self.path, name) for name in names if name[0].isdigit()
        ]

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(reversed(self.versions()), None)

    def has_reached(self, number: int) -> bool:
        """Return whether version ``number`` or a later one has been committed."""
        latest = self.latest()
        return latest is not None and latest.number >= number

    def find(self, **metadata: Any) -> Version | None:
        """Return the latest version whose commit metadata matches exactly, if any."""
        return next(
            (
                version
                for version in reversed(self.versions())
                if version.read_notes() == metadata
            ),
            None,
        )

    def draft(self, number: int | None = None, scope: str = WHOLE) -> Version:
        """Return an uncommitted version to write to. ``number`` defaults to the next version number."""
        if number is None:
            number = latest.number + 1 if (latest := self.latest()) else 0
        return Version(
            self.spark, self.path, f"{number:012d}.{scope}.{uuid.uuid4().hex[:12]}"
        )


class VersionedTable(VersionedFolder):
    """A table that supports full overwrites and incremental appends that write only the new rows.

    With ``merge``, an associative function that reduces rows to one per key, appends become upserts. Writers may
    pass a version ``number``, such as a batch id. The write is skipped if that version or a later one is already
    committed, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self._written: set[Version] = set()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the returned DataFrame.

        ``key_filter`` filters rows by key before the merge, so excluded rows are never shuffled.
        """
        live = _live_versions(self.versions())
        df = key_filter(self._rows_of(live)) if key_filter else self._rows_of(live)
        return self.merge(df) if self.merge and len(live) > 1 else df

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, number, WHOLE)

    def add(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has a merge function.

        With a merge function, compaction rewrites the whole table. Otherwise it only combines recent, small versions.
        """
        live = _live_versions(self.versions())
        if len(live) <= COMPACT_AFTER:
            self._write(df, number, CHANGES)
            return
        to_compact = live if self.merge else _versions_to_compact(live)
        scope = WHOLE if to_compact == live else f"{SINCE}{to_compact[0].first_number}"
        self._write(
            self._rows_of(to_compact).unionByName(df, allowMissingColumns=True),
            number,
            scope,
        )

    def expire(self, after_writes: int) -> None:
        """Delete versions written by this instance that were superseded at least ``after_writes`` writes ago.

        Readers still using those versions will fail. Versions from other runs are never deleted.
        """
        versions = self.versions()
        old_versions = versions[: max(0, len(versions) - after_writes)]
        for version in self._written & set(old_versions) - set(
            _live_versions(old_versions)
        ):
            version.marker().remove()
            HadoopPath(self.spark, version.path).remove()
            self._written.remove(version)

    def _rows_of(self, versions: list[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, df: DataFrame, number: int | None, scope: str) -> None:
        if number is not None and self.has_reached(number):
            return
        version = self.draft(number, scope)
        write_table(
            (self.merge(df) if self.merge else df).to(self.schema), version.path
        )
        version.commit()
        self._written.add(version)


def table_digest(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of ``df``, used to record which input a version was built from."""
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28, 0)"))
    ).first()
    return f"{n_rows}:{hash_sum or 0}"


def _live_versions(versions: list[Version]) -> list[Version]:
    """Return the versions that have not been superseded by a later one."""
    live: list[Version] = []
    for version in versions:
        while live and live[-1].number >= version.first_number:
            live.pop()
        live.append(version)
    return live


def _versions_to_compact(live: list[Version]) -> list[Version]:
    """Select the latest version, extending backwards while each covers no more writes than all later ones combined."""
    start = len(live) - 1
    while (
        start
        and live[start - 1].number - live[start - 1].first_number
        <= live[-1].number - live[start - 1].number
    ):
        start -= 1
    return live[start:]

"""Spark session configuration shared by the CLI and the tests."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Model fitting repeats the same stages. The default cache of 100 classes would force recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up the Spark checkpoints created during fitting once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Send tiles to Python in small batches so the JVM never buffers a whole tile.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming queries keep state for every key they have seen, which is too much to store on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Over TCP, short Python tasks often wait 40 ms for an ACK. Local only: cluster paths can be too long for Unix sockets.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended configuration, overridden by ``settings``.

    Results don't depend on this configuration, so you can also use your own session. Omit ``master``
    when running under ``spark-submit``.
    """
    local_settings = (
        LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("tastegraph").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

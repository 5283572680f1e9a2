"""Build Spark sessions with configuration tuned for this project's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from visatide.sources.tables import PARSING_TASKS_SETTING

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Source text compresses well, so file size underestimates the memory needed for a broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Pages and archives are large values, and the reader holds a full batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column operation makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # Inputs are small, so splits and shuffle partitions must be small to use every core.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Without its native library, Hadoop spawns a process for each checksum file and each checkpoint rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Many short jobs share one JVM, so reuse generated code and Python workers across them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the master specified by ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("visatide")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with ``cores`` threads."""
    parallelism_settings = dict.fromkeys(
        ["spark.sql.shuffle.partitions", PARSING_TASKS_SETTING], str(cores)
    )
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            **LOCAL_SETTINGS,
            **parallelism_settings,
            **(settings or {}),
        }
    )

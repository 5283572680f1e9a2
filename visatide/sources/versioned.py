"""A versioned Parquet table with atomic merges.

Overwriting a folder in place loses existing rows if the job fails mid-write, and a merge cannot recover them
from its input. Each change is therefore written to a new ``v<number>`` folder and committed by publishing a
small manifest that maps each partition to its current folder. Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visatide.sources.files import Folder, escape_glob

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


class VersionedTable:
    """A table at ``path``, optionally partitioned by ``partition`` so that merges rewrite only affected partitions.

    ``partition`` names a low-cardinality string column with path-safe, non-null values, such as calendar months.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._manifests = Folder(spark, f"{path}/manifests")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame | None:
        """Read the current version, optionally limited to ``partitions``. Return None if no version exists."""
        return self._rows(self._manifest(), partitions)

    def read_or_empty(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if no version exists."""
        df = self.read(partitions)
        return template_df.limit(0) if df is None else df

    def partitions_of(self, df: DataFrame) -> dict[str, int | None]:
        """Count the rows of ``df`` per table partition. The count is None for an unpartitioned table."""
        return (
            dict(df.groupBy(self._partition).count().collect())
            if self._partition
            else {_UNPARTITIONED: None}
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes``.

        The merge is idempotent if duplicate rows do not affect the result of ``combine``. Returns the full table.
        """
        manifest = self._manifest()
        if not manifest["folders"]:
            return self.replace(combine(changes))
        affected = self.partitions_of(changes) if partitions is None else partitions
        return self.replace(
            combine(self._rows(manifest, affected).unionByName(changes)), affected
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the given partitions, or the entire table, with ``df``. Returns the full table."""
        manifest = self._manifest()
        version = manifest["version"] + 1
        unchanged = (
            {}
            if partitions is None
            else {k: v for k, v in manifest["folders"].items() if k not in partitions}
        )
        written = self._write(df, f"v{version}")
        manifest = {
            "version": version,
            "schema": df.schema.toNullable().jsonValue(),
            "folders": unchanged | written,
        }
        self._manifests.publish_text(f"{version:012d}.json", json.dumps(manifest))
        return self._rows(manifest, None)

    def superseded_folders(self) -> list[str]:
        """List the folders that later versions have replaced, for a retention job to expire."""
        manifests = [
            json.loads(self._manifests.read_text(name))
            for name in self._manifest_names()
        ]
        referenced = {
            folder for manifest in manifests for folder in manifest["folders"].values()
        }
        return [
            f"{self._path}/{folder}"
            for folder in sorted(referenced - set(self._manifest()["folders"].values()))
        ]

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        target = f"{self._path}/{folder}"
        if not self._partition:
            df.write.mode("overwrite").parquet(target)
            return {_UNPARTITIONED: folder}
        writer = df.withColumn(
            _PARTITION_COLUMN, df[self._partition]
        ).write.partitionBy(_PARTITION_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target
        )
        names = [
            name
            for name in Folder(self._spark, target).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _rows(
        self, manifest: dict, partitions: Collection[str] | None
    ) -> DataFrame | None:
        if manifest["schema"] is None:
            return None
        folders = [
            v
            for k, v in manifest["folders"].items()
            if partitions is None or k in partitions
        ]
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *(escape_glob(f"{self._path}/{folder}") for folder in folders)
        )

    def _manifest(self) -> dict:
        names = self._manifest_names()
        if not names:
            return {"version": 0, "schema": None, "folders": {}}
        return json.loads(self._manifests.read_text(names[-1]))

    def _manifest_names(self) -> list[str]:
        return [name for name in self._manifests.names() if name.endswith(".json")]

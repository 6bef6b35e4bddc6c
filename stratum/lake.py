"""Folder and namespace layout of a lake.

A lake is a root URI on a Hadoop-compatible file system plus a catalog namespace for published tables.
Layers are folders below the root; streaming state (checkpoints, stored schemas) lives apart from the data.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stratum.sources.tables import DEFAULT_FORMAT


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Work folders of a run go below it, so every executor can reach them and they survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage (HDFS, object store)"
        )
    return root.rstrip("/")


@dataclass(frozen=True)
class Lake:
    """Root URI, the namespace gold tables are published to, and the file format of all tables (bronze lookups stay CSV)."""

    root: str
    namespace: str = "gold"
    table_format: str = DEFAULT_FORMAT

    def layer(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw(self, folder: str) -> str:
        return f"{self.root}/raw/{folder}"

    def bronze(self, folder: str) -> str:
        return f"{self.root}/bronze/{folder}"

    def silver(self, folder: str) -> str:
        return f"{self.root}/silver/{folder}"

    def gold(self, folder: str) -> str:
        return f"{self.root}/gold/{folder}"

    def state(self, stream: str) -> str:
        """Checkpoint and stored-schema folder of one stream, outside every data folder."""
        return f"{self.root}/_state/{stream}"

    def table(self, name: str) -> str:
        """Qualified catalog name of a published table."""
        return f"`{self.namespace}`.`{name}`"

    def ensure_namespace(self, spark: SparkSession) -> None:
        """Create the namespace idempotently, with its own location under the lake."""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION '{self.gold('_namespace')}'"
        )

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str, table_format: str = DEFAULT_FORMAT) -> "Lake":
        """A fresh lake below the shared checkpoint folder, with a namespace of its own.

        Used by self-contained runs of a job; the folder is left in place because results are read lazily.
        """
        token = uuid.uuid4().hex[:10]
        slug = re.sub(r"[^0-9A-Za-z_]", "_", purpose)
        root = f"{shared_scratch_root(spark)}/stratum/{slug}-{time.strftime('%Y%m%dT%H%M%S')}-{token}"
        return cls(root=root, namespace=f"{slug}_{token}", table_format=table_format)

"""Fitted artifacts, trained once per input and reused by every later job.

Layout below ``root`` (a folder of the shared workspace)::

    <fingerprint>/<artifact>/<run id>/...   written first, never overwritten
    <fingerprint>/_commits/<artifact>/      a one-row JSON marker written last

The fingerprint hashes the input files' paths, sizes and modification times and the
parameters, so new data or new settings never reuse stale models. An artifact exists
only once its marker exists: a job stopped half way leaves an unreferenced folder and
the next run fits again. Markers name the run folder they commit.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from farelens.workspace import input_fingerprint

__all__ = ["ArtifactStore", "STORE_VERSION", "input_fingerprint"]

# Bump when the meaning of stored artifacts changes.
STORE_VERSION = "5"


class ArtifactStore:
    """Commit-marked artifacts for one input and parameter set."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{key}"

    def _marker(self, artifact: str) -> str:
        return f"{self.base}/_commits/{artifact}"

    def committed(self, artifact: str) -> dict | None:
        """The marker of ``artifact`` if it was committed, else None."""
        try:
            rows = self.spark.read.option("recursiveFileLookup", True).json(self._marker(artifact)).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        return json.loads(min(r["manifest"] for r in rows))

    def new_location(self, artifact: str) -> str:
        return f"{self.base}/{artifact}/{uuid.uuid4().hex}"

    def commit(self, artifact: str, location: str, **facts) -> dict:
        manifest = {"location": location, "version": STORE_VERSION, **facts}
        marker = self.spark.createDataFrame([(json.dumps(manifest),)], "manifest string")
        # Each run writes a marker of its own, so one that was cut short cannot hide the next.
        marker.coalesce(1).write.json(f"{self._marker(artifact)}/{uuid.uuid4().hex}")
        # Another run may have committed the same artifact first; both are equivalent.
        return self.committed(artifact) or manifest

    def table(self, artifact: str, build, **facts) -> tuple[DataFrame, dict]:
        """Read a committed table, or build it with ``build(location) -> facts`` and commit."""
        manifest = self.committed(artifact)
        if manifest is None:
            location = self.new_location(artifact)
            extra = build(location) or {}
            manifest = self.commit(artifact, location, **facts, **extra)
        return self.spark.read.parquet(manifest["location"]), manifest

    def folder(self, artifact: str, build) -> tuple[str, dict]:
        """Location of a committed folder, or build it with ``build(location) -> facts`` and commit."""
        manifest = self.committed(artifact)
        if manifest is None:
            location = self.new_location(artifact)
            extra = build(location) or {}
            manifest = self.commit(artifact, location, **extra)
        return manifest["location"], manifest

    def pipeline(self, artifact: str, fit) -> tuple[PipelineModel, dict]:
        """Load a committed pipeline model, or fit it with ``fit() -> PipelineModel`` and commit."""
        manifest = self.committed(artifact)
        if manifest is None:
            location = self.new_location(artifact)
            model = fit()
            model.write().save(location)
            manifest = self.commit(artifact, location)
            return model, manifest
        return PipelineModel.load(manifest["location"]), manifest

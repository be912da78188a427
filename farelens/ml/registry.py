"""Which version of each fare model is in use.

Every activation is a small JSON file of its own and nothing is overwritten, so readers see
the old version or the new one, never something between. The highest number counts; of two
that were written at once, every reader picks the same.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def history(self, model: str) -> list[dict]:
        """Every activation of ``model``, oldest first: number, version and location."""
        try:
            rows = self.spark.read.option("recursiveFileLookup", True).json(f"{self.root}/{model}").collect()
        except AnalysisException:
            return []
        entries = [json.loads(r["entry"]) for r in rows if r["entry"]]
        return sorted(entries, key=lambda e: (e["number"], e["id"]))

    def active(self, model: str) -> dict | None:
        return next(reversed(self.history(model)), None)

    def activate(self, model: str, version: str, location: str) -> dict:
        """Put the stored model at ``location`` in use; does nothing when it already is."""
        now = self.active(model)
        if now and (now["version"], now["location"]) == (version, location):
            return now
        entry = {"number": now["number"] + 1 if now else 1, "id": uuid.uuid4().hex, "version": version, "location": location}
        row = self.spark.createDataFrame([(json.dumps(entry),)], "entry string").coalesce(1)
        row.write.json(f"{self.root}/{model}/{entry['id']}")
        return entry

    def load(self, model: str) -> PipelineModel:
        """The active version of ``model`` with its preprocessing."""
        entry = self.active(model)
        if entry is None:
            raise LookupError(f"no version of {model} is active")
        return PipelineModel.load(entry["location"])

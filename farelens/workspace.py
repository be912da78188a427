"""Where jobs write their tables, models and streaming checkpoints.

Outputs live under the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``farelens.workspace.dir`` when set), never in a machine-local temporary folder.
Each data source gets its own sub-folder, named by a hash of its location, so jobs
over different inputs never share state.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "farelens.workspace.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs, read from the session's settings."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "farelens needs a shared folder for its outputs: set spark.checkpoint.dir "
            f"or {WORKSPACE_CONF} on the session"
        )
    return root.rstrip("/")


def source_key(source: str) -> str:
    """Short stable name for a data location."""
    return hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:16]


def area(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for outputs derived from ``source``: ``<root>/farelens/v<version>/<key>/<parts>``.

    The package version is part of the path, so stored models, landed tables and
    stream checkpoints of one version are never resumed by another.
    """
    from farelens import __version__

    return "/".join([shared_root(spark), "farelens", f"v{__version__}", source_key(source), *parts])


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash of the files under ``paths`` (path, size, modification time), from a listing only."""
    from pyspark.sql import functions as F

    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        row = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").cast("string").alias("newest"),
            F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        ).first()
        parts.append(f"{row['n']}|{row['bytes']}|{row['newest']}|{row['h']}")
    return hashlib.sha1(";".join(parts).encode()).hexdigest()[:20]


def fresh(spark: SparkSession, source: str, *parts: str) -> str:
    """A new, unique folder below :func:`area`, for one run's outputs."""
    return area(spark, source, *parts, uuid.uuid4().hex)


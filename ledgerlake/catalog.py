"""Catalog layers, shared work folders and file-system helpers.

The warehouse has four layers: ``ds`` (staging), ``dm`` (marts), ``rd`` (reference
data) and ``logs``. Each maps to a catalog database; the mapping is a parameter so a
deployment (or a test) can point the layers at databases of its own.

Work folders live under the session's ``spark.checkpoint.dir``, which a cluster
points at shared storage; every run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYER_NAMES = ("ds", "dm", "rd", "logs")
#: How written rows are packed: a refresh keeps the old rows beside the new ones for a while.
PACKED = "zstd"


@dataclass(frozen=True)
class Layers:
    """Database name of each warehouse layer."""

    ds: str = "ds"
    dm: str = "dm"
    rd: str = "rd"
    logs: str = "logs"

    def table(self, layer: str, name: str) -> str:
        if layer not in LAYER_NAMES:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{getattr(self, layer)}.{name}"

    def create(self, spark: SparkSession, root: str | None = None) -> "Layers":
        """Create the layer databases if missing (under ``root`` when given)."""
        for layer in LAYER_NAMES:
            db = getattr(self, layer)
            location = f" LOCATION '{root}/{db}'" if root else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{location}")
        return self


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def materialize(df):
    """``df`` written once to the checkpoint folder and read back, cutting its
    lineage so that several later branches share one computation. Without a
    checkpoint folder the plan is returned unchanged (recomputed per branch)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            return df
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df, purpose: str):
    """``df`` written once as Parquet to a fresh work folder and read back. Later
    branches share one computation, and a lost executor costs a re-read of shared
    storage. The folder is deleted when the application ends."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression=PACKED)
    fs, hpath, _ = _fs(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, in one spelling."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly in ``folder`` (names only, no data)."""
    fs, hpath, _ = _fs(spark, folder)
    return sorted(
        str(s.getPath().toString())
        for s in fs.listStatus(hpath)
        if s.isFile() and s.getPath().getName().endswith(suffix) and not s.getPath().getName().startswith(("_", "."))
    )


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file, replacing ``target`` if present."""
    fs, src, jvm = _fs(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        fs.delete(dst, False)
    if not fs.rename(src, dst):
        raise IOError(f"could not move {source} to {target}")

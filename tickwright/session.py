"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Bar dates, ISO renderings and text without a zone are all defined in UTC,
    so a host-dependent zone would move rows between partitions.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or one
    already given to ``SparkContext.setCheckpointDir``). Where neither is set, a
    local session gets a private folder; on a cluster, whose machines share no
    local folder, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickwright-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Folders this process created through :func:`fresh_dir`. Jobs rewrite files
# in place only below one of these, never below a path handed to them.
_MADE_HERE: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def require_made_here(path: str) -> None:
    """Refuse to rewrite files below ``path`` unless this run created it.

    In-place rewrites (compaction, upserts) replace files; they are allowed
    only on tables this process made. For any other table, write the result
    to a new folder instead.
    """
    norm = path.rstrip("/")
    if not any(norm == m or norm.startswith(m + "/") for m in _MADE_HERE):
        raise PermissionError(f"{path} was not created by this run; write to a new folder instead")

"""The shared folder where jobs stage tables, exports and stream checkpoints.

On a cluster this is the folder named by ``spark.checkpoint.dir``, visible to every
executor. Only a local session without that setting gets a fresh temporary folder;
a cluster session without it is an error, never a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only in local mode."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def source_tag(source_dir: str) -> str:
    """A short stable name for a source folder, so its staged tables never mix with others."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


# Version of the stored layout (staged tables, logs, stream state);
# changed whenever that layout changes, so state written in an older layout is never
# read back as if it were current.
STATE_LAYOUT = "layout-4"


def work_dir(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """Folder for one purpose (staging, exports, a stream) derived from one source folder."""
    return f"{checkpoint_root(spark)}/panelspark/{STATE_LAYOUT}/{purpose}/{source_tag(source_dir)}"

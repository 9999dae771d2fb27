"""Where jobs keep intermediate and published files.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared by all executors), in a fresh sub-folder per run.  Only a local run may
do without: it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="gondola-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty location for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/gondola/{purpose}-{uuid.uuid4().hex[:12]}"


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The files at ``path``, or None where nothing was written yet; any other read problem is raised."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps know its size and don't repeat its work."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Where jobs put intermediate and output folders.

Every folder a job creates lives under the shared folder named by the
session's ``spark.checkpoint.dir``, which all executors can reach. Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder that every executor can reach"
        )
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/playlog/{name}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Play times are instants and every day, hour and text rendering in this
    library means UTC, so the table readers call this before building plans.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Files that every executor needs: shipped by Spark from where the session runs."""

from __future__ import annotations

import os

from pyspark import SparkFiles
from pyspark.sql import SparkSession


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str) -> str:
    """Send a local file to all executors; returns the name for ``shipped``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped(name: str) -> str:
    """Inside a task: the local path of a shipped file."""
    return SparkFiles.get(name)

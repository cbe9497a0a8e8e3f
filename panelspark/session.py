"""Where jobs keep their intermediate and published files.

On a cluster, the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session, never invented, so every executor sees the same
files and lineage cuts survive the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources import paths


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder")
    return folder


_recordings: list[list[str]] = []


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job inside the shared folder."""
    folder = paths.join(shared_folder(spark), "panelspark", f"{name}-{uuid.uuid4().hex[:12]}")
    for made in _recordings:
        made.append(folder)
    return folder


@contextmanager
def recorded_folders() -> Iterator[list[str]]:
    """The run folders made inside, so that a job of many steps can remove those of a
    step whose result is stored."""
    made: list[str] = []
    _recordings.append(made)
    try:
        yield made
    finally:
        _recordings.remove(made)


def remove_folders(spark: SparkSession, made: list[str], needed: DataFrame) -> list[str]:
    """Remove folders recorded by :func:`recorded_folders`, but for those that
    ``needed`` still reads. Returns what is left."""
    read = {part for file in needed.inputFiles() for part in file.split("/")}
    left = [folder for folder in made if folder.rsplit("/", 1)[1] in read]
    for folder in set(made) - set(left):
        paths.remove(spark, folder)
    return left


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once, as Parquet in the shared folder, and read it back.

    Later actions neither recompute it nor see inputs that changed meanwhile,
    read only the columns they need, and don't depend on any executor's disk.
    """
    spark = df.sparkSession
    location = run_folder(spark, "kept")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)

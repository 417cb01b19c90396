"""Helpers for managing job output and intermediate tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="forecourt-")).as_uri())
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared root."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table under the shared root and read it back.

    The copy truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    The scratch table is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = resolve_output_folder(spark, None, "scratch")
    rows.write.mode("errorifexists").parquet(scratch_dir)
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, since fetching thousands of entries individually over Py4J takes seconds.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return [
        entry.rpartition("/")[2]
        for entry in joined_paths.split(f",{fs.makeQualified(path)}")
        if entry
    ]


def check_replaceable(spark: SparkSession, folder: str, extension: str) -> None:
    """Raise ``FileExistsError`` unless the directory is missing, empty or contains only a previous export."""
    for name in list_names(spark, folder):
        if not re.fullmatch(rf"_SUCCESS|_temporary|part-.*\.{extension}", name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an earlier export."
            )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str, modified_ms: int) -> None:
    """Create a small text file with the given modification time. The file must not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.setTimes(path, modified_ms, -1)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)

"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Matches the names of Spark's data files, partition folders, markers and their checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d|\w+=|_SUCCESS|_temporary|spark-staging-)"
)

_PROCESS_ID = uuid.uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder's entry names (unordered), a file's name, or nothing for a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        for entry in fs.listStatus(hadoop_path):
            yield entry.getPath().getName()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path has data, ignoring the marker and temporary files that readers skip."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"The folder {folder} could not be created.")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fail if it exists, so two writers can't both create it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def validate_overwrite_path(
    spark: SparkSession, path: str, allowed_pattern: re.Pattern = _SPARK_OUTPUT_PATTERN
) -> str:
    """Return `path` after checking that each entry is Spark output or matches `allowed_pattern`.

    Spark's overwrite mode deletes everything at the target, so a mistyped path can cause data loss.
    """
    for name in list_names(spark, path):
        if not (_SPARK_OUTPUT_PATTERN.match(name) or allowed_pattern.match(name)):
            raise FileExistsError(
                f"{path} is not replaced, because no Spark job wrote {name}."
            )
    return path


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors, setting the checkpoint dir if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="cartscore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str, reuse: bool = False) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits.

    Each call creates a new folder, unless `reuse` is set to keep one per process and prefix.
    """
    name = f"{prefix}-{_PROCESS_ID if reuse else uuid.uuid4().hex}"
    folder = f"{shared_folder(spark).rstrip('/')}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()

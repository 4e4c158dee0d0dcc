"""Shared cluster storage and filesystem operations that Spark's readers and writers do not provide."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Jobs write tables from multiple threads; the lock prevents them from reading partially written small files.
_SMALL_FILES_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframes-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/riskframes-{purpose}-{uuid.uuid4().hex}"


def create_scratch_path(spark: SparkSession) -> str:
    """Return a path for intermediate files inside a new directory that is deleted on application exit."""
    scratch_dir = generate_unique_path(spark, "scratch")
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{scratch_dir}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed only once.

    The copy survives executor loss, and its file size tells the planner whether it can be broadcast.
    """
    scratch_path = create_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[str]:
    """Write a DataFrame to a shared staging directory, yield its path, and delete it if the block succeeds.

    The directory is kept on failure so that a restarted job can resume from it.
    """
    staging_dir = generate_unique_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir, compression=COMPRESSION)
    yield staging_dir
    file_system, path = _get_filesystem_and_path(rows.sparkSession, staging_dir)
    file_system.delete(path, True)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but scoped to a `with` block so that streaming queries do not accumulate copies."""
    with staged(rows) as staging_dir:
        yield rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, unless it exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.createNewFile(path)


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return an absolute path, resolving relative paths against the working directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return (path if path.isAbsolute() else file_system.makeQualified(path)).toString()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def append_atomically(rows: DataFrame, folder: str) -> None:
    """Append rows atomically by writing Parquet to a staging directory and renaming it to a subdirectory of `folder`."""
    subdir_name = uuid.uuid4().hex
    rows.write.parquet(f"{folder}_drafts/{subdir_name}", compression=COMPRESSION)
    file_system, staging_path = _get_filesystem_and_path(
        rows.sparkSession, f"{folder}_drafts/{subdir_name}"
    )
    if not file_system.rename(
        staging_path,
        _get_filesystem_and_path(rows.sparkSession, f"{folder}/{subdir_name}")[1],
    ):
        raise OSError(f"Could not move {staging_path} into {folder}.")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with _SMALL_FILES_LOCK:
        if not file_system.exists(path):
            return ""
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with _SMALL_FILES_LOCK, closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

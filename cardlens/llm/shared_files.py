"""Binary file I/O on storage shared by all Spark tasks.

Each task attempt writes to a unique file name. It then commits the file either by renaming it or by returning its name
in the output rows, which Spark keeps for only one attempt. Partial files from lost executors are therefore never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, resolved with Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def unique_file_name(index: int, suffix: str) -> str:
    """Return a file name that sorts by `index` and is unique across task attempts."""
    return f"shard-{index:08d}-{uuid4().hex[:12]}.{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing. `folder` must be a URI as returned by `qualified`."""
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically by renaming a temporary file. All task attempts must write the same content."""
    temp_name = f"_{name}.{uuid4().hex}"
    with create(folder, temp_name) as file:
        file.write(content)
    filesystem, path = _locate(folder)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")


def open_random_access(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map on locally mounted file systems and range reads otherwise."""
    filesystem, path = _locate(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    return opener(f"{path}/{name}")


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    # Arrow expects the s3:// scheme, whereas Hadoop uses s3a://.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))

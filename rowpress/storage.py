"""Shared storage paths and per-run working folders."""

from __future__ import annotations

import json
import logging
import os
import re
import tempfile
import uuid
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?"
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Location:
    """A file or folder accessible from both Spark (via ``uri``) and Python tasks (via Arrow)."""

    uri: str
    path: str = field(compare=False, repr=False)
    filesystem: fs.FileSystem = field(compare=False, repr=False)

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        """Return a child path. Names may come from data, so path traversal is rejected."""
        if not name or not {"", ".", ".."}.isdisjoint(name.split("/")):
            raise ValueError(f"{name!r} does not name a path inside {self.uri}")
        return Location(f"{self.uri}/{name}", f"{self.path}/{name}", self.filesystem)

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(
            self.uri.rpartition("/")[0], self.path.rpartition("/")[0], self.filesystem
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self.filesystem.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def require_unused(self) -> Location:
        """Raise if this folder contains anything other than hidden files or staging data from a failed run."""
        if any(not name.startswith(("_staging", ".")) for name in self.names()):
            raise FileExistsError(f"{self} already holds files")
        return self

    def next_numbered(self) -> Location:
        """Return the next version's path in this folder, zero-padded so versions sort in creation order."""
        return (
            self
            / f"{max(map(int, filter(str.isdecimal, self.names())), default=0) + 1:09d}"
        )

    def make_folder(self) -> Location:
        """Create this folder and any missing parents."""
        self.filesystem.create_dir(self.path)
        return self

    def open_read(self) -> pa.NativeFile:
        """Open this file for random-access reads."""
        return self.filesystem.open_input_file(self.path)

    def open_write(self) -> pa.NativeFile:
        """Open this file for writing, without inferring compression from its extension."""
        return self.filesystem.open_output_stream(self.path, compression=None)

    def move_to(self, target: Location) -> None:
        """Rename atomically, so readers of ``target`` see either the old or the new content."""
        target.parent.make_folder()
        self.filesystem.move(self.path, target.path)

    def read_json(self) -> Any:
        """Read a value written by :meth:`write_json`."""
        with self.open_read() as stream:
            return json.loads(stream.read())

    def write_json(self, value: Any) -> None:
        """Atomically write a value as JSON."""
        temp_file = self.parent.make_folder() / f".{uuid.uuid4().hex}"
        with temp_file.open_write() as stream:
            stream.write(json.dumps(value, indent=1).encode())
        temp_file.move_to(self)


PathLike = str | os.PathLike | Location


def resolve_location(spark: SparkSession, path: PathLike) -> Location:
    """Resolve a path as Spark does, using the cluster's default file system if it has no scheme."""
    if isinstance(path, Location):
        return path
    path = os.fspath(path)
    uri = _URI.fullmatch(path)
    if uri:
        path = uri["path"] or "/"
    else:
        uri = _URI.fullmatch(
            spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        )
    scheme = uri["scheme"]
    authority = uri["authority"] or ""
    if scheme == "file":
        path = os.path.abspath(path)
        return Location(f"file://{path}", path, fs.LocalFileSystem())
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be absolute on a {scheme} file system")
    path = path.rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return Location(
        f"{scheme}://{authority}{path}", root.rstrip("/") + path, filesystem
    )


class ManagedFolder:
    """A new folder created and owned by the current run.

    All deletes in the library go through this class, so data from users or other runs is never removed.
    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Location, label: str, *, exact_name: bool = False):
        self.location = parent / (
            label if exact_name else f"{label}-{uuid.uuid4().hex}"
        )
        if self.location.exists():
            raise FileExistsError(f"{self.location} exists already")
        self.location.make_folder()

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this folder so it survives executor loss."""
        return materialize_table(df, self.location / f"table-{uuid.uuid4().hex}")

    def remove_file(self, name: str) -> None:
        """Delete a file under this folder."""
        self.location.filesystem.delete_file((self.location / name).path)

    def remove_folder(self, name: str) -> None:
        """Delete a subfolder."""
        self.location.filesystem.delete_dir((self.location / name).path)

    def discard(self) -> None:
        """Try to delete the folder. A killed task may still be writing to it, which must not fail the export."""
        try:
            self.location.filesystem.delete_dir(self.location.path)
        except OSError as error:
            logging.getLogger(__name__).warning(
                "left the working folder %s behind: %s", self.location, error
            )


def materialize_table(df: DataFrame, location: Location) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    df.write.parquet(location.uri)
    return df.sparkSession.read.schema(df.schema).parquet(location.uri)


def get_shared_root(spark: SparkSession) -> Location:
    """Return the cluster's shared folder for data that must survive executor loss."""
    root = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowpress-"))
        root = spark.sparkContext.getCheckpointDir()
    return resolve_location(spark, root)


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> ManagedFolder:
    """Create a new scratch folder under the shared root."""
    return ManagedFolder(get_shared_root(spark), f"rowpress-{label}")


def resolve_target_folder(spark: SparkSession, target: PathLike | None) -> Location:
    """Resolve a job's output folder, defaulting to a new folder under the shared root."""
    return (
        create_scratch_folder(spark, "export").location
        if target is None
        else resolve_location(spark, target)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitions and their order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession).uri)
    return df.checkpoint()

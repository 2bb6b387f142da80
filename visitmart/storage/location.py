"""Path utilities for manifests, reports and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from codecs import BOM_UTF8
from contextlib import suppress
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory, given as a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, independent of the working directory. Local paths omit the scheme."""
        return (
            self._file_system.makeQualified(self._path).toString().removeprefix("file:")
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else ()
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, max_bytes: int = 1 << 16) -> bytes:
        """Read the first bytes of a text file, decompressing based on its extension and stripping any UTF-8 BOM."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._path
        )
        stream = self._file_system.open(self._path)
        try:
            head = (codec.createInputStream(stream) if codec else stream).readNBytes(
                max_bytes
            )
            return bytes(head).removeprefix(BOM_UTF8)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2) + "\n")

    def commit_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = self._hidden_sibling()
        temp_file.write_text(text)
        temp_file.move_to(self)

    def replace_text(self, text: str) -> None:
        """Overwrite this file without exposing a partial write to readers.

        If rename can't overwrite, the old file is first moved to a hidden path, so the file is briefly missing.
        """
        temp_file = self._hidden_sibling()
        temp_file.write_text(text)
        with suppress(Py4JJavaError):
            if self._file_system.rename(temp_file._path, self._path):
                return
        self.move_to(self._hidden_sibling())
        temp_file.move_to(self)

    def _hidden_sibling(self) -> Location:
        parent_dir, _, name = self.uri.rpartition("/")
        return Location(self.spark, f"{parent_dir}/.{name}.{uuid4().hex}")

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class FolderReplacer:
    """Replaces directories under a root without exposing partial writes or deleting old data.

    Stage output under ``incoming``, then ``install`` each completed directory. The previous contents
    are archived under ``_replaced``.
    """

    WORKING_FOLDERS = ("_incoming", "_replaced")

    def __init__(self, root: Location):
        self._root = root
        self._archive = root / "_replaced" / uuid4().hex

    @cached_property
    def incoming(self) -> Location:
        return (self._root / "_incoming").new_temporary_folder("write") / "data"

    def set_aside(self, name: str) -> None:
        """Archive a file or directory under the root, if it exists."""
        if (self._root / name).exists():
            (self._root / name).move_to(self._archive / name)

    def install(self, staged_dir: Location, name: str) -> None:
        """Move a staged directory to its final path under the root."""
        self.set_aside(name)
        staged_dir.move_to(self._root / name)

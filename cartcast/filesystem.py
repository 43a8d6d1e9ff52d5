"""Path utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        java_path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = java_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(java_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return self._at(self._java("org.apache.hadoop.fs.Path")(self._path, name))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder

    def release(self) -> None:
        """Delete this folder early. It must come from `make_temporary_folder` in this run."""
        if not self._fs.cancelDeleteOnExit(self._path):
            raise PermissionError(f"{self} is no temporary folder of this run")
        self._fs.delete(self._path, True)

    def rename(self, target: HadoopPath) -> None:
        """Move this file or folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target.parent._path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def first_lines(self, n: int) -> list[str]:
        """Return up to `n` leading lines of an uncompressed text file without reading the rest."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._fs.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return list(islice(iter(reader.readLine, None), n))

    def write_json(self, value: Any) -> None:
        """Atomically create this file with `value` serialized as JSON."""
        temp_file = self.parent / f".{self.name}-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(json.dumps(value, indent=2).encode())
        temp_file.rename(self)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def can_splice(self) -> bool:
        """Return whether the file system can concatenate files without copying data, like HDFS."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def splice(self, write_parts: Callable[[HadoopPath], Sequence[HadoopPath]]) -> None:
        """Create this file in a new folder by concatenating the parts `write_parts` writes there.

        HDFS concat requires non-empty source files in the same folder as the target.
        """
        folder = self.parent
        if folder.exists():
            raise FileExistsError(str(folder))
        parts = write_parts(folder)
        if any(str(part.parent) != str(folder) for part in parts):
            raise ValueError(f"the parts of {self} must lie in its own folder")
        non_empty_parts = [part for part in parts if part.size()]
        gateway = self._spark.sparkContext._gateway
        paths = gateway.new_array(
            self._java("org.apache.hadoop.fs.Path"), len(non_empty_parts)
        )
        for i, part in enumerate(non_empty_parts):
            paths[i] = part._path
        self._fs.create(self._path, False).close()
        if non_empty_parts:
            self._fs.concat(self._path, paths)
        for part in parts:
            self._fs.delete(part._path, False)

    def _at(self, java_path: Any) -> HadoopPath:
        """Wrap `java_path` in a `HadoopPath` on the same file system."""
        other = copy.copy(self)
        other._path = java_path
        return other

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)

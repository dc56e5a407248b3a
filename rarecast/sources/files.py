"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Hadoop FileSystem API wrapper using the session's credentials. Use Spark for table I/O."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def find(self, directory: str, file_name: str) -> Iterator[str]:
        """Recursively yield the URIs of files named ``file_name``, including in hidden directories.

        Each level is listed in one batch, as a JVM call costs more than listing a small directory.
        """
        fs, hadoop_path = self._locate(directory)
        hadoop = self._jvm.org.apache.hadoop
        separator = "\0"
        splitter = self._jvm.java.util.regex.Pattern.compile(separator)
        pending = (
            {fs.makeQualified(hadoop_path).toString()}
            if fs.exists(hadoop_path)
            else set()
        )
        while pending:
            pending_paths = hadoop.util.StringUtils.stringToPath(
                splitter.split(separator.join(pending))
            )
            listed_paths = hadoop.fs.FileUtil.stat2Paths(fs.listStatus(pending_paths))
            joined_paths = self._jvm.scala.Predef.genericWrapArray(
                listed_paths
            ).mkString(separator)
            entries = set(filter(None, joined_paths.split(separator)))
            # listStatus returns the path itself for a file, and the children for a directory.
            yield from sorted(
                path for path in entries & pending if path.endswith(f"/{file_name}")
            )
            pending = entries - pending

    def absolute_path(self, path: str) -> str:
        """Return the absolute path without the URI scheme and host."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def size_of(self, directory: str) -> int | None:
        """Return a directory's total size in bytes, or None if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else None
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if the path already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, document: Any) -> None:
        self.write_text(path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    @contextmanager
    def new_folder(self, prefix: str, keep: bool = True) -> Iterator[str]:
        """Create a unique directory; delete it on exit if the block raises or ``keep`` is false."""
        directory = f"{prefix}-{uuid4().hex[:12]}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        try:
            yield directory
        except Exception:
            keep = False
            raise
        finally:
            if not keep:
                self.discard_own(directory)

    def discard_own(self, directory: str) -> None:
        """Recursively delete a directory. Only pass a uniquely named one the caller just created."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)

"""Access to small control files, such as commit records, on any file system Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class SharedPath:
    """A path backed by the Hadoop FileSystem API, supporting local, HDFS and object store URLs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def absolute(self) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def holds_any(self, urls: Iterable[str]) -> bool:
        """Return whether any of the fully qualified file URLs is under this directory."""
        base_url = urlsplit(self._files.makeQualified(self._path).toUri().toString())
        same_store_urls = (
            url for url in map(urlsplit, urls) if url.netloc == base_url.netloc
        )
        return any(url.path.startswith(f"{base_url.path}/") for url in same_store_urls)

    def count_matching(self, pattern: str) -> int:
        """Count the entries in this directory whose names match a glob pattern."""
        return len(self._files.globStatus(self._to_path(self._path, pattern)) or ())

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes, decompressing according to the file extension."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        codec = codec_factory(self._files.getConf()).getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Write `content` as JSON atomically. The file must not already exist."""
        temp_path = self._to_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was written by another run."
            )

    def delete(self) -> None:
        self._files.delete(self._path, True)

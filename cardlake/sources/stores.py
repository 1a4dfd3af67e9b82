"""Single-file stream I/O for executors, using the Spark session's storage configuration."""

from __future__ import annotations

import io
import shutil
import uuid
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow.fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

COPY_BUFFER_BYTES = 2**20
# URI schemes that tasks open with PyArrow. Schemes omitted from the setting use Spark's own file systems.
STREAMED_SCHEMES = ("file", "s3", "s3a", "gs", "hdfs")
STREAMED_SCHEMES_SETTING = "spark.cardlake.streamedSchemes"
_OBJECT_STORES = ("s3", "gcs", "abfs")
# Maps Arrow S3 options to Hadoop S3A config keys, without the "fs.s3a." or "fs.s3a.bucket.<bucket>." prefix.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


@dataclass(frozen=True)
class FileSystems:
    """PyArrow file access for fully qualified URIs with a supported scheme (see :meth:`reaches`).

    Instances are created from the Spark session and serialized to the executors with each task.
    """

    s3a_settings: dict[str, str] = field(repr=False)
    schemes: tuple[str, ...] = STREAMED_SCHEMES
    _opened: dict[str, pyarrow.fs.FileSystem] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> FileSystems:
        settings = dict(
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getPropsWithPrefix("fs.s3a.")
        )
        return cls(
            settings,
            tuple(
                spark.conf.get(
                    STREAMED_SCHEMES_SETTING, ",".join(STREAMED_SCHEMES)
                ).split(",")
            ),
        )

    def reaches(self, uri: str) -> bool:
        return uri.partition(":")[0] in self.schemes

    def reached(self, uri: Column) -> Column:
        return F.substring_index(uri, ":", 1).isin(*self.schemes)

    def s3_options(self, bucket: str) -> dict:
        """Return the Arrow S3 options for ``bucket``.

        Unset options fall back to Arrow's defaults, such as credentials from the environment.
        """

        def get_setting(name: str) -> str | None:
            return self.s3a_settings.get(
                f"bucket.{bucket}.{name}"
            ) or self.s3a_settings.get(name)

        options = {
            option: get_setting(name)
            for option, name in _S3_SETTINGS.items()
            if get_setting(name)
        }
        options["scheme"] = (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        return options | {
            "force_virtual_addressing": get_setting("path.style.access") != "true"
        }

    def locate(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve ``uri`` to an Arrow file system and a path within it."""
        if uri.startswith("file:"):
            return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip(
                "/"
            )
        scheme, _, rest = uri.partition("://")
        host, _, path = rest.partition("/")
        root = f"{scheme}://{host}"
        if root not in self._opened:
            if scheme in ("s3", "s3a"):
                self._opened[root] = pyarrow.fs.S3FileSystem(**self.s3_options(host))
            else:
                self._opened[root] = pyarrow.fs.FileSystem.from_uri(root)[0]
        return self._opened[root], (
            f"{host}/{path}" if scheme in ("s3", "s3a", "gs") else f"/{path}"
        )

    def open(self, uri: str) -> BinaryIO:
        file_system, path = self.locate(uri)
        return io.BufferedReader(file_system.open_input_file(path), COPY_BUFFER_BYTES)

    def put(self, uri: str, content: BinaryIO) -> int:
        """Atomically write a stream to ``uri`` and return its size in bytes. Safe under task retries."""
        file_system, path = self.locate(uri)
        parent_dir, _, file_name = path.rpartition("/")
        commits_on_close = file_system.type_name in _OBJECT_STORES
        write_path = (
            path
            if commits_on_close
            else f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
        )
        if not commits_on_close:
            file_system.create_dir(parent_dir)
        with file_system.open_output_stream(write_path, compression=None) as stream:
            shutil.copyfileobj(content, stream, COPY_BUFFER_BYTES)
            size = stream.tell()
        if not commits_on_close:
            file_system.move(write_path, path)
        return size

    def move(self, source_uri: str, target_uri: str) -> None:
        """Move a staged file to its final location, copying it if a rename is not possible. Safe to retry."""
        (source_fs, source_path), (target_fs, target_path) = self.locate(
            source_uri
        ), self.locate(target_uri)
        if (
            not source_fs.get_file_info(source_path).is_file
            and target_fs.get_file_info(target_path).is_file
        ):
            return
        if source_fs.equals(target_fs) and target_fs.type_name not in _OBJECT_STORES:
            target_fs.create_dir(target_path.rpartition("/")[0])
            with suppress(OSError):
                return target_fs.move(source_path, target_path)
        with self.open(source_uri) as stream:
            self.put(target_uri, stream)

    def list(self, uri: str) -> list[tuple[str, int]]:
        """Return the URI and size of every file at or under ``uri``, sorted by path."""
        file_system, path = self.locate(uri)
        if (root_info := file_system.get_file_info(path)).is_file:
            return [(uri, root_info.size)]
        entries = file_system.get_file_info(
            pyarrow.fs.FileSelector(path, recursive=True)
        )
        files = sorted(
            (info.path.removeprefix(path), info.size)
            for info in entries
            if info.is_file
        )
        return [(uri + relative_path, size) for relative_path, size in files]

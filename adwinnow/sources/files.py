"""File operations missing from the DataFrame API, for any file system Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = spark.sparkContext
        self._path_class = self._hadoop("Path")
        self._root = self._path_class(path)
        fs = self._root.getFileSystem(self._context._jsc.hadoopConfiguration())
        # Bypass local checksums: a file and its checksum file cannot be replaced atomically.
        self._is_local = fs.getScheme() == "file"
        self._files = fs.getRawFileSystem() if self._is_local else fs

    def exists(self) -> bool:
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of paths matching a glob pattern such as ``2025/*.parquet``."""
        statuses = self._files.globStatus(self._child(pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file by renaming a temp file, so readers never see a partial write."""
        self.rename(self._draft(name, content), name)

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a file by renaming a temp file over it, which is atomic on HDFS and POSIX."""
        temp_path = self._child(self._draft(name, text.encode()))
        target_path = self._child(name)
        if not (self._is_local and self._files.rename(temp_path, target_path)):
            rename_enum = self._hadoop("Options$Rename")
            rename_options = self._context._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            uri = self._files.getUri()
            hadoop_conf = self._files.getConf()
            file_context = self._hadoop("FileContext").getFileContext(uri, hadoop_conf)
            file_context.rename(temp_path, target_path, rename_options)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"another job has written {self._child(new_name)}")

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        self._files.setTimes(self._child(name), epoch_seconds * 1000, -1)

    def _draft(self, name: str, content: bytes) -> str:
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_name

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _hadoop(self, class_name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{class_name}")

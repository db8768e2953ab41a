"""File utilities built on the Hadoop FileSystem API to support any cluster storage."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

_COPY_BUFFER_BYTES = 1 << 20
_MAX_OPEN_FILES = 64
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def escape_glob(path: str) -> str:
    """Escape a path for use inside a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_source_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Recursively list the files whose names match ``glob``, without opening them."""
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=glob, recursiveFileLookup=True
    )
    return files_df.select(
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def parquet_size_bound(spark: SparkSession, files: Sequence[str]) -> int:
    """Return an upper bound in bytes on the decoded size of Parquet files, for any encoding.

    Only footers are read. Each row is bounded by the uncompressed size of its row group.
    """
    reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    conf, max_bytes = _hadoop_conf(spark), 0
    for path in _hadoop_paths(spark, files):
        row_groups = reader.readFooter(conf, path).getBlocks().toArray()
        max_bytes += sum(
            group.getRowCount() * group.getTotalByteSize() for group in row_groups
        )
    return max_bytes


def read_first_lines(spark: SparkSession, files: Sequence[str]) -> list[str | None]:
    """Return the first line of each plain or compressed text file, or None if it is empty."""
    jvm = spark.sparkContext._jvm
    conf = _hadoop_conf(spark)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read_first_line(path) -> str | None:
        stream = path.getFileSystem(conf).open(path)
        codec = codec_factory.getCodec(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = jvm.java.io.InputStreamReader(stream, "UTF-8")
            return jvm.java.io.BufferedReader(reader).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, _hadoop_paths(spark, files)))


class Folder:
    """A directory on any Hadoop-compatible file system accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(_hadoop_conf(spark))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or ())

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._fs.createNewFile(self._hadoop_path(f"{self.path}/{name}"))

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._hadoop_path(f"{self.path}/{name}"))

    def move_in(self, source: str, name: str) -> str:
        """Move ``source`` into this directory and return its new path. Fails if ``name`` exists."""
        path = f"{self.path}/{name}"
        if self.exists(name) or not self._fs.rename(
            *map(self._hadoop_path, (source, path))
        ):
            raise OSError(f"Cannot move {source} to {path}")
        return path

    def concatenate(self, parts: Sequence[str], name: str) -> str:
        """Concatenate part files into a new file in this directory and return its path.

        File systems with native concat support, such as HDFS, avoid copying data but consume the
        part files. On other file systems, the data is streamed through the driver.
        """
        if not self._fs.hasPathCapability(
            self._hadoop_path(self.path), _CONCAT_CAPABILITY
        ):
            return self._copy_together(parts, name)
        non_empty_parts = [
            part for part in parts if self._fs.getLength(self._hadoop_path(part))
        ]
        sources = self._spark.sparkContext._gateway.new_array(
            self._hadoop_path, len(non_empty_parts)
        )
        for i, part in enumerate(non_empty_parts):
            sources[i] = self._hadoop_path(self.move_in(part, f"{name}.{i}"))
        # Start with an empty target, since some file systems append to it and others overwrite it.
        self.touch(name)
        self._fs.concat(self._hadoop_path(f"{self.path}/{name}"), sources)
        return f"{self.path}/{name}"

    def publish(self, staged_file: str, name: str) -> str:
        """Move a staged file here as ``name``, overwriting any existing file. Returns its path."""
        path = f"{self.path}/{name}"
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._hadoop_path(staged_file), self._hadoop_path(path), options)
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_path = self._new_subfolder(prefix)
        try:
            yield Folder(self._spark, temp_path)
        finally:
            self._fs.delete(self._hadoop_path(temp_path), True)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        path = self._new_subfolder(prefix)
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    def _copy_together(self, parts: Sequence[str], name: str) -> str:
        path = f"{self.path}/{name}"
        target = self._fs.create(self._hadoop_path(path), False)
        try:
            for part in parts:
                source = self._fs.open(self._hadoop_path(part))
                try:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, target, _COPY_BUFFER_BYTES, False
                    )
                finally:
                    source.close()
        finally:
            target.close()
        return path

    def _new_subfolder(self, prefix: str) -> str:
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._hadoop_path(path))
        return path


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _hadoop_paths(spark: SparkSession, uris: Sequence[str]) -> Iterator:
    jvm = spark.sparkContext._jvm
    return map(jvm.org.apache.hadoop.fs.Path, map(jvm.java.net.URI, uris))

"""File operations built on the Hadoop FileSystem API, supporting any path Spark can write to."""

from collections.abc import Sequence
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A file or folder on a local disk, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: "str | Location"):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this is not a folder."""
        if not self.is_folder():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file entirely into memory."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_head(self, size: int) -> bytes:
        """Read up to the first ``size`` bytes, decompressing based on the file extension."""
        codec_factory = (
            self.spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._path)
        raw_stream = self._system.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(size))

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new UTF-8 file."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def join_from(self, part_files: Sequence["Location"]) -> None:
        """Create this file by concatenating part files from the same folder.

        The caller must own the part files, as concatenation may delete them. File systems with
        native concat, such as HDFS, relink blocks without sending data through the driver.
        Otherwise, this falls back to a streaming copy.
        """
        if self._system.hasPathCapability(self._path, _CONCAT_CAPABILITY):
            self.write_text("")
            with suppress(Py4JJavaError, PySparkException):
                return self._relink(part_files)
            # HDFS rejects a concat (e.g. in an encryption zone) before modifying any files.
            self.remove()
        with closing(self._system.create(self._path, False)) as stream:
            for part in part_files:
                with closing(self._system.open(part._path)) as source:
                    io_utils = self.spark._jvm.org.apache.hadoop.io.IOUtils
                    io_utils.copyBytes(source, stream, COPY_BUFFER_BYTES)

    def _relink(self, part_files: Sequence["Location"]) -> None:
        non_empty_paths = [
            part._path
            for part in part_files
            if self._system.getFileStatus(part._path).getLen()
        ]
        path_class = self.spark._jvm.org.apache.hadoop.fs.Path
        sources = self.spark.sparkContext._gateway.new_array(
            path_class, len(non_empty_paths)
        )
        sources[:] = non_empty_paths
        self._system.concat(self._path, sources)

"""List directories and track progress with marker files on any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

MAX_CONCURRENT_RENAMES = 32


class Folder:
    """A directory that may not exist yet.

    Markers are empty files, so they cannot be partially written. Their names start with an underscore,
    so readers of the directory's data ignore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def claim(self, purpose: str) -> None:
        """Ensure the library owns this directory for ``purpose`` before any of its contents are overwritten.

        A missing or empty directory is claimed with a marker in its parent, where an overwrite cannot delete it.
        """
        path = self._hadoop_path(self.path)
        marker_path = self._hadoop_path(
            path.getParent(), f"_{path.getName()}.{purpose}"
        )
        if not self._files.exists(marker_path):
            if self._files.exists(path) and len(self._files.listStatus(path)):
                raise FileExistsError(
                    f"{self.path} holds files that this job did not write; choose another folder"
                )
            self._files.create(marker_path, True).close()

    def entries(self, prefix: str) -> list[str]:
        """List the file and directory names that start with ``prefix``, with the prefix removed."""
        statuses = self._files.globStatus(self._child(f"{prefix}*")) or ()
        return [status.getPath().getName().removeprefix(prefix) for status in statuses]

    def partitions(self, column: str) -> list[tuple[str, str]]:
        """Return the string value and path of each partition for the given partition column."""
        return [
            (unquote(name), f"{self.path}/{column}={name}")
            for name in self.entries(f"{column}=")
        ]

    def change_extension(self, old: str, new: str) -> None:
        """Change the extension of the part files that Spark has just written to this directory."""

        def rename(name: str) -> None:
            if not self._files.rename(
                self._child(f"part-{name}"),
                self._child(f"part-{name.removesuffix(old)}{new}"),
            ):
                raise OSError(f"could not rename part-{name} in {self.path}")

        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename, self.entries("part-")))

    def mark(self, name: str) -> None:
        """Create a marker file if it does not already exist."""
        if not self.is_marked(name):
            self._files.create(self._child(f"_{name}"), True).close()

    def is_marked(self, name: str) -> bool:
        """Return whether the marker file exists."""
        return self._files.exists(self._child(f"_{name}"))

    def marks(self, prefix: str) -> list[str]:
        """List the marker names that start with ``prefix``, with the prefix removed."""
        return self.entries(f"_{prefix}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return the file count and a combined hash of paths, sizes and modification times, without reading contents."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return tuple(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )

"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a base directory path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first non-blank line of a plain or compressed text file, or ``""`` if none."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        codec = codec_factory.getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            java_io = self._jvm.java.io
            decompressed_stream = codec.createInputStream(stream) if codec else stream
            reader = java_io.BufferedReader(
                java_io.InputStreamReader(decompressed_stream, "UTF-8")
            )
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(" ")), "")
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a scratch directory."""
        self._files.delete(self._path, True)

    def create(self, text: str = "") -> None:
        """Create a small text file; fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

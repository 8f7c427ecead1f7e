"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

from collections.abc import Collection

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging-")
# Write the success marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_safe_to_overwrite(
    spark: SparkSession, path: str, own: Collection[str] = ()
) -> None:
    """Raise ``FileExistsError`` if a path contains anything but the output of a previous write.

    Only Spark's part files and markers and the names in ``own`` are allowed. This prevents data
    loss from a mistyped output path.
    """
    names = children(spark, path)
    if unexpected := [
        n for n in names if not n.startswith(SPARK_OUTPUT_PREFIXES) and n not in own
    ]:
        raise FileExistsError(
            f"{path} is not replaced, because it holds {unexpected[0]}"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _locate(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )

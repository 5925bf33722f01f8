"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from quarterlight.errors import ConcurrentWriteError, MissingInputError


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` with the input's description if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of the folder's entries that start with ``prefix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entry_names if name.startswith(prefix))


def iter_parquet_file_stats(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, int]]:
    """Yield the byte size and row group count of each Parquet file at the path, listing and opening files lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file_cls = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    file_reader_cls = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        file_path = status.getPath().toString()
        if file_path.endswith(".parquet") and "/_temporary/" not in file_path:
            with closing(
                file_reader_cls.open(input_file_cls.fromStatus(status, fs.getConf()))
            ) as reader:
                yield status.getLen(), reader.getRowGroups().size()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a new file using ``write_new_bytes``."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``ConcurrentWriteError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise ConcurrentWriteError(f"another writer has created {path}")


def publish_files(
    spark: SparkSession, write: Callable[[str], None], folder: str
) -> None:
    """Put the files that ``write(path)`` creates into a folder, with Spark's parts as ``part-00000.csv`` and so on.

    Each takes the place of the file of that name. Nothing is removed: parts beyond the last new one are emptied.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    context = _java_class(spark, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_option = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
    overwrite[0] = rename_option.OVERWRITE
    with temporary_subfolder(
        spark, fs.makeQualified(hadoop_path).getParent().toString()
    ) as staging:
        write(f"{staging}/files")
        fs.mkdirs(hadoop_path)
        renames = {
            name: f"part-{i:05d}.csv"
            for i, name in enumerate(names(spark, f"{staging}/files", "part-"))
        }
        for stale_part in set(names(spark, folder, "part-")) - set(renames.values()):
            if re.fullmatch(r"part-\d+\.csv", stale_part):
                fs.create(
                    _resolve_hadoop_path(spark, f"{folder}/{stale_part}")[1], True
                ).close()
        for name in reversed(names(spark, f"{staging}/files")):
            source, target = f"{staging}/files/{name}", qualify_path(
                spark, f"{folder}/{renames.get(name, name)}"
            )
            context.rename(
                _resolve_hadoop_path(spark, source)[1],
                _resolve_hadoop_path(spark, target)[1],
                overwrite,
            )


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent`` and delete it on exit."""
    path = f"{parent}/staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)

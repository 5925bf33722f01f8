"""Read and write CSV with headers. Delimiters, quotes, newlines, whitespace and empty strings all round-trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a folder of CSV part files whose names sort in row order. Nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS, sep=separator, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, all columns are strings named by the header.

    The read fails if a file's header doesn't match the schema or the other files. Files are only splittable
    across tasks when ``multi_line`` is false.
    """
    # Use a null sentinel that never occurs, so only empty fields are null and "" stays an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine=multi_line,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex
    )
    return (reader.schema(schema) if schema else reader).csv(path)


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, splitting files across tasks if an initial scan finds no multiline fields.

    A line with an odd number of quotes indicates a newline inside a field. Such files must be parsed sequentially,
    so the records are repartitioned after reading.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    if spark.read.text(path).filter(quote_count % 2 == 1).isEmpty():
        return read_csv(spark, path, multi_line=False)
    return read_csv(spark, path).repartition(spark.sparkContext.defaultParallelism)

"""Schemas and readers for the corpus tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.sources import files
from quarterlight.sources.folder import repartition_if_needed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    files.require(spark, _table_path(folder, name), f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(folder, name))


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and repartition it if it has too few row groups to use all cores."""
    return repartition_if_needed(
        read_table(spark, folder, name), _table_path(folder, name)
    )


def _table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"

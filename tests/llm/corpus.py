"""Small test corpora of synthetic text generated from syllables."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.llm.tables import SCHEMAS, read_table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wa xe yo zu".split()
VOCABULARY = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "n", "lt")
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences and paragraphs with roughly Zipf-distributed words."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1]
        parts.append(word.capitalize() if index % 9 == 0 else word)
        parts.append(rng.choice([". ", ". ", ".\n"]) if index % 9 == 8 else " ")
    return "".join(parts).strip()


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Create a near-duplicate by replacing randomly chosen words."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "x"),
    (9005, "Ünïcode İstanbul ẞ 数据 😀 no split\x85here \x00 nul"),
    (9006, generate_prose(9006, 30_000)),
    (9007, "y" * 70_000),
    (9008, generate_prose(9008, 80)),
    (9008, generate_prose(9008, 80)),
    (9009, "again and again " * 60),
    (None, generate_prose(9010, 70)),
    (None, None),
    (-5, generate_prose(9011, 60)),
    (2**62, generate_prose(9011, 60)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and helper columns, plus one that needs escaping."""
    return df.withColumns(
        {name: F.lit("extra") for name in ("_fields", "shard", "odd.name`", *names)}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_tuples(rows) -> list[tuple]:
    """Return rows as tuples, in the same order as ``tests.comparing.to_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_corpus(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus folder and return its path. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        num_columns = schema.count(",") + 1
        rows = [
            (*row, *[None] * (num_columns - len(row))) for row in tables.get(name, [])
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def to_labelled_pandas(result: DataFrame, folder: str):
    """Join a query result to the document labels and return a pandas DataFrame."""
    return result.join(
        read_table(result.sparkSession, folder, "labels"), "doc_id"
    ).toPandas()

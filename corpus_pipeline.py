"""Pipeline that turns a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and processes the output of the previous stage. ``folder`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.llm.decontamination import with_clean_text, with_contamination
from quarterlight.llm.jaccard_join import one_of_each_class
from quarterlight.llm.packing import pack_documents, build_sequences
from quarterlight.llm.queries import TOKENIZER, TOXICITY_THRESHOLD
from quarterlight.llm.substring_dedup import without_repeats
from quarterlight.llm.tables import read_repartitioned, read_table
from quarterlight.llm.tasks import quoted
from quarterlight.llm.tokenizing import tokenizer_path
from quarterlight.llm.toxicity import ToxicityModel
from quarterlight.session import build_session
from quarterlight.sources.workspace import staged, materialize_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled data in ``folder``. Empty texts are kept."""
    model = ToxicityModel.fit(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return _unpack_rows(
        model.with_scores(_pack_rows(docs)).filter(
            F.col("toxicity_score") < TOXICITY_THRESHOLD
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """One document of each class of near duplicates. Rows without words or without an id all stay."""
    return one_of_each_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents that become blank as a result."""
    deduped_df = without_repeats(_pack_rows(docs))
    return _replace_cut_text(deduped_df, F.size("removed") > 0, F.col("kept_text"))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages that match benchmark items, dropping documents that become blank as a result."""
    contamination_df = with_contamination(
        _pack_rows(docs), read_table(spark, folder, "benchmark")
    )
    return _replace_cut_text(
        with_clean_text(contamination_df), F.col("n_hit") > 0, F.col("clean_text")
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its token ids and position."""
    return pack_documents(docs, tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared folder."""
    docs = read_repartitioned(spark, folder, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(staged(stage(spark, docs, folder)))
        return materialize_parquet(final_stage(spark, docs, folder))


def main() -> None:
    """Write the padded training sequences of a corpus folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    build_sequences(run(build_session("corpus-pipeline"), args.folder)).write.parquet(
        args.output
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input columns in a ``row`` struct so operators can't overwrite them."""
    fields = [
        F.lit("").alias(name) if name == "text" else quoted(name)
        for name in docs.columns
    ]
    return docs.select("doc_id", "text", F.struct(*fields).alias("row"))


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _replace_cut_text(
    packed_df: DataFrame, is_modified: Column, cleaned_text: Column
) -> DataFrame:
    """Update ``text`` and ``n_chars`` on modified rows, drop those left blank, and unpack the result."""
    updates = {"text": F.when(is_modified, cleaned_text).otherwise(F.col("text"))}
    if "n_chars" in packed_df.schema["row"].dataType.names:
        n_chars = F.when(is_modified, F.length(cleaned_text)).otherwise(
            F.col("row.n_chars")
        )
        updates["row"] = F.col("row").withField("n_chars", n_chars)
    return _unpack_rows(
        packed_df.filter(~is_modified | cleaned_text.rlike(r"\S")).withColumns(updates)
    )


if __name__ == "__main__":
    main()

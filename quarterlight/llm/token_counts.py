"""Count the tokens in documents of any length, in one pass and without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlight.llm.tasks import Columns, with_text_columns
from quarterlight.llm.texts import byte_lengths, decode_strings
from quarterlight.llm.tokenizing import Chunking, TokenizerFile


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``n_chunks`` (the number of overlapping chunks spliced).

    The count equals that of tokenizing the whole text without adding special tokens; a special token's string
    within a text is encoded as that token. Only two chunks' tokens are in memory at a time. A null or empty text
    has zero bytes and zero tokens. Document IDs are ignored, and duplicate rows are each counted.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(TokenizerFile.read(spark, tokenizer_path))

    def count_tokens(texts: pa.Array) -> Columns:
        chunk_sizes = [
            [len(ids) for ids in chunking.parts(tokenizer.value.encoder, text)]
            for text in decode_strings(texts)
        ]
        return {
            "n_bytes": byte_lengths(texts),
            "n_tokens": [*map(sum, chunk_sizes)],
            "n_chunks": [*map(len, chunk_sizes)],
        }

    return with_text_columns(
        docs, count_tokens, "n_bytes long, n_tokens long, n_chunks long"
    )

"""Queries that run each text operator over a full table in a corpus folder and return a compact per-row summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.llm.decontamination import with_contamination
from quarterlight.llm.jaccard_join import similarity_classes
from quarterlight.llm.labelled import assign_fold, deduplicate_labels
from quarterlight.llm.language_model import LanguageModel
from quarterlight.llm.packing import pack_documents
from quarterlight.llm.quality_classifier import QualityClassifier
from quarterlight.llm.quality_rules import QualityRules, with_rule_statistics
from quarterlight.llm.substring_dedup import without_repeats
from quarterlight.llm.tables import read_repartitioned, read_table
from quarterlight.llm.token_counts import with_token_counts
from quarterlight.llm.tokenizing import tokenizer_path
from quarterlight.llm.toxicity import ToxicityModel
from quarterlight.llm.url_filter import ALLOW, BLOCK, HostReputation, Rule, extract_path
from quarterlight.sources.workspace import materialize_checkpoint

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates: chains of documents that share 80 % of their 5-word shingles."""
    return similarity_classes(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 80% of the corpus, and under its root."""
    docs = read_repartitioned(spark, folder, "documents")
    held_out = _is_held_out(folds=5, remainder=1)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.root.train_tokens).cast("long").alias("train_tokens")
    return model.scores(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's rate of low-quality or toxic pages.

    Pages are joined to labels on the ``doc_id`` parsed from the number at the end of the URL path, if present.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = deduplicate_labels(
        labels.withColumn("is_bad", is_bad), "is_bad"
    ).withColumnRenamed("label", "is_bad")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/([0-9]+)(/|\.[a-z]+)?$", 1
    ).try_cast("long")
    reputation = HostReputation.fit(
        pages.withColumn("doc_id", doc_id).join(doc_labels, "doc_id")
    )
    classified_df = reputation.with_verdicts(pages, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    counts_df = with_token_counts(
        read_repartitioned(spark, folder, "documents"), tokenizer_path(TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a classifier fitted on an 80% training split."""
    held_out = _is_held_out(folds=5, remainder=0)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    model = QualityClassifier.fit(read_table(spark, folder, "documents"), train_labels)
    scored_df = model.with_scores(read_repartitioned(spark, folder, "documents"))
    return _select_predictions(scored_df, held_out, "quality_score", QUALITY_THRESHOLD)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_repartitioned(spark, folder, "documents"), tokenizer_path(TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return removal counts and a digest of the rest."""
    deduplicated_df = without_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic with a lexicon fitted on a two-thirds training split."""
    held_out = _is_held_out(folds=3, remainder=1)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    model = ToxicityModel.fit(read_table(spark, folder, "documents"), train_labels)
    scored_df = model.with_scores(read_repartitioned(spark, folder, "documents"))
    return _select_predictions(
        scored_df, held_out, "toxicity_score", TOXICITY_THRESHOLD
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the fixed rules and the isolation forest."""
    docs = read_repartitioned(spark, folder, "documents").select("doc_id", "text")
    stats_df = materialize_checkpoint(with_rule_statistics(docs).drop("text"))
    classified_df = QualityRules.fit(
        stats_df, read_table(spark, folder, "labels")
    ).with_verdicts(stats_df)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    overlap_df = with_contamination(
        read_repartitioned(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out(folds: int, remainder: int) -> Column:
    """Flag the documents in fold ``remainder``. Rows with a null id are never held out."""
    return assign_fold(folds).eqNullSafe(remainder).alias("held_out")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out, F.col(score_col).alias("score"), predicted
    )

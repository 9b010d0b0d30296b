"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import katz, pieces
from tableprep.llm.embedding_dedup import find_near_duplicate_vectors
from tableprep.llm.language import LanguageModel, with_language
from tableprep.llm.minhash import find_near_duplicate_groups
from tableprep.llm.mixing import plan_mixture
from tableprep.llm.quality import assess_quality
from tableprep.llm.sharding import assign_shards
from tableprep.llm.text import in_fold, tokenizer_file
from tableprep.llm.token_counts import with_token_counts
from tableprep.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, with_toxicity
from tableprep.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDS = 16
REPORT_SHINGLE_WORDS = 4


def _toxicity_held_out() -> Column:
    return in_fold(1, folds=3)


def _language_held_out() -> Column:
    return in_fold(0, folds=5)


def fit_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on the ``labels`` table, holding out one third of the labels."""
    return Lexicon.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_toxicity_held_out())
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, holding out one fifth of the documents."""
    return LanguageModel.fit(docs.filter(~_language_held_out()))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality thresholds for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    failures = F.array_join("failed_signals", ",").alias("failed_signals")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", failures)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as its four best segmentations and verify the decoding round trip."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL)).drop("text")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an unpruned Katz backoff trigram model fitted on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    model, scores = katz.fit_and_score(
        docs, learn_from=~in_fold(1, folds=5), min_counts=(1, 1, 1)
    )
    train_tokens = f"{model.discounting.tokens}L AS train_tokens"
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and mark one per cluster to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of all tokens, flattening the source, language and topic distributions."""
    return plan_mixture(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating exact duplicates."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (4-word shingle Jaccard >= 0.8) and mark one per cluster to keep."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), REPORT_SHINGLE_WORDS
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs))
    held_out = _language_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(docs, tokenizer_file(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return with_toxicity(docs, fit_lexicon(spark, docs, data_dir)).select(
        "doc_id",
        _toxicity_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )

"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes (spark, documents, tables_dir) and returns the documents that
it keeps, with their columns; the last one adds tokens.  ``run`` writes every
stage's result to the shared scratch folder, so a later stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import language, leaks, secrets, similarity, tokens
from wardstat.llm.common import stored
from wardstat.llm.jobs import piece_model
from wardstat.session import read_table


def _set_apart(documents: DataFrame) -> DataFrame:
    """The same rows with column names that no operator adds, so that extra columns pass unchanged."""
    return documents.toDF(*(f"own_{c}" for c in documents.columns))


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects, among them those without a letter."""
    model, own = language.train(documents), _set_apart(documents)
    return language.identify(own, model, "own_text").where("accepted").select(own.columns).toDF(*documents.columns)


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = similarity.similar_groups(documents, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def without_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.find_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def without_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Black out credentials; the documents stay."""
    own = _set_apart(documents)
    found = secrets.find_secrets(own, "own_text")
    changed = found.withColumn("own_text", secrets.redacted(F.col("own_text"), F.col("secrets")))
    if "n_chars" in documents.columns:
        length = F.char_length("own_text").cast(documents.schema["n_chars"].dataType)
        changed = changed.withColumn("own_n_chars", F.when(F.size("secrets") > 0, length).otherwise(F.col("own_n_chars")))
    return changed.select(own.columns).toDF(*documents.columns)


def tokenized(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return tokens.encode_texts(documents, piece_model())


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    documents = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, tables_dir), "stage")
    return STAGES[-1][1](spark, documents, tables_dir)

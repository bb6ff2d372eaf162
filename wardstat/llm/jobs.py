"""The corpus operators applied to the stored tables with production parameters.

Each job is a function of (spark, tables_dir) over a folder of Parquet tables
that holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import (
    filter_audit, fingerprints, language, leaks, main_text, phrases, repeats, secrets, sharding, similarity,
    token_files, tokens, warc,
)
from wardstat.llm.common import stored, with_position
from wardstat.session import fresh_dir, read_table


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without markup and boilerplate."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).drop("html")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: length, digest and kind of its record."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return warc.archived_pages(pages, fresh_dir(spark, "archives"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain ones, places of all."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents)
    count = lambda kind: F.size(F.filter("direct_secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(_listed(F.col("direct_secrets")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def _held_out() -> Column:
    """A quarter of the documents never teaches the language model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(~_held_out()))
    return language.identify(documents.drop("lang"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in one of eight shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(documents, "doc_id", shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of 85 % common four-word n-grams."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return similarity.similar_groups(documents, width=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place of the most similar passage."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return leaks.find_leaks(documents, read_table(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited version ends in the beginning of the next document in descending
    order of ``doc_id`` (the first follows the last) instead of its last third.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = with_position(
        documents.select("doc_id", F.char_length("text").cast("long").alias("n_chars")), F.col("doc_id").desc()
    )
    total = F.lit(max(1, placed.count()))
    following = placed.withColumn("position", (F.col("position") + 1) % total).join(
        placed.select("position", F.col("doc_id").alias("next_id")), "position"
    ).select("doc_id", "next_id", "n_chars", F.floor(F.col("n_chars") / 3).cast("int").alias("cut"))

    donors = following.select(F.col("doc_id").alias("_id"), F.col("next_id").alias("doc_id"), "cut", "n_chars")
    heads = documents.join(donors, "doc_id").select(
        F.col("_id").alias("doc_id"), "cut", "n_chars", F.substring("text", F.lit(1), F.col("cut")).alias("head")
    )
    edited = documents.join(heads, "doc_id").withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), F.col("head"))
    )
    versions = edited.select("doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    # Fingerprints and digests come from one job, so that both use one shuffle of the texts.
    digests = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    marks = fingerprints.fingerprints(versions, ["doc_id", "version"])
    both = stored(marks.unionByName(digests, allowMissingColumns=True), "fingerprints")

    own, changed = (both.where(F.col("version") == i).select("doc_id", "fingerprint") for i in (0, 1))
    return (
        both.where("version is null").select("doc_id", "n_chars", "edited_sha256")
        .join(own, "doc_id")
        .join(changed.withColumnRenamed("fingerprint", "edited_fingerprint"), "doc_id")
        .join(following.select("doc_id", "next_id"), "doc_id")
        .join(own.toDF("next_id", "_next"), "next_id")
        .select(
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            fingerprints.likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
        )
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = documents.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("_whole"))
    # Digests are taken before the join, so that no text is moved for it.
    cut = repeats.repeated_parts(documents, span=100).select(
        "doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("_kept")
    )
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("_kept", "_whole").alias("kept_sha256"),
    )


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives the text back."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode_texts(documents, piece_model())
    back = tokens.decoded(spark, F.col("tokens"), piece_model())
    # Pieces write a space as U+2581, so that character itself comes back as a space.
    plain = F.translate(F.coalesce("text", F.lit("")), tokens.SPACE, " ")
    return encoded.select("doc_id", "n_tokens", "tokens", (back == plain).alias("restored"))


def filter_audit_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order of the filters."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    return filter_audit.filter_interactions(documents, labels)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to binary files of token ids and read back: its place, length and checksum."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids").withColumnRenamed("key", "doc_id")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to five words that each language uses far more often than chance."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))

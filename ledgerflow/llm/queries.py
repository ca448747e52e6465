"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, language, mixing, ngram_join, packing, quality, simhash, substrings, token_files, urls, whitening
from ledgerflow.llm.common import new_folder
from ledgerflow.llm.tokens import tokenizer_json

#: Sites that the crawl may keep or must leave out.
URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _text_sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files, read back from them."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), new_folder(spark, "tokens"), tokenizer_json("byte_bpe_50k.json"))
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.Mix(_table(spark, folder, "documents")).amounts()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that occur more than once."""
    found = substrings.remove_repeated(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _text_sha256(F.col("text")).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document with equal text, and whether it is the one that stays."""
    digest = {"text_sha256": _text_sha256(exact_dedup.without_white_space())}
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), digest).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = language.train(documents.where(~held_out))
    found = language.identify_language(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages the URL rules allow, with their aliases."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(_table(spark, folder, "documents")).drop("row_key")


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word n-grams."""
    return ngram_join.ngram_groups(_table(spark, folder, "documents"), words=3, percent=90).drop("row_key")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))

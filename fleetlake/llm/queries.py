"""The text operations applied to the tables of a lake, each as a function of (spark, lake root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from . import (byte_bpe, collocations, exact_dedup, hilbert, language, merkle, packing, ppm, quality_rules, sentencepiece_codec,
               simhash, url_filter)
from .common import LOWER, UPPER


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one exactly (but for the case of A-Z), and which copy stays."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints of three-word shingles."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base rules and those learned from the labels."""
    docs = read_table(spark, root, "documents")
    rows = quality_rules.training_statistics(docs, read_table(spark, root, "labels"))
    judged = quality_rules.judge_quality(docs.select("doc_id", "text"), quality_rules.learn_rules(rows))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document go in training sequences of 2,048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment names in ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, root, "documents"), path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen equal shards of the documents, ordered along a Hilbert curve over language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert.hilbert_shards(docs, ["lang", "source", "size"], 16, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


#: Hosts and paths of the page table that a crawl blocks, or allows again within what is blocked.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, root: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    listed = spark.createDataFrame(URL_RULES if rules is None else rules, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), listed).select(
        "page_id", "host", "path", "rule", "verdict")


def _fold(folds: int):
    """Which of so many equal folds each document belongs to, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out for testing."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(language.training_samples(docs.where(_fold(5) != 0)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a language model of six sevenths of them; the rest is held out for testing."""
    found = ppm.score_texts(read_table(spark, root, "documents").select("doc_id", "text"), _fold(7) != 2)
    return found.withColumn("held_out", _fold(7) == 2)


def sentencepiece_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with the 32,000-piece model in the folder ``tokenizers``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_codec.read_model(spark, path)
    return sentencepiece_codec.encode_texts(read_table(spark, root, "documents"), model)


def byte_bpe_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE ids of every document and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.encode_texts(read_table(spark, root, "documents"), ranks)
    return byte_bpe.decode_ids(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations.mine_collocations(read_table(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether a copy checks out in which every fifth text lost its capitals."""
    docs = read_table(spark, root, "documents")
    altered = F.when(_fold(5) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    row = lambda text: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = docs.select("doc_id", "source", row(F.col("text")).alias("leaf"), row(altered).alias("claimed"))
    return merkle.verify_rows(rows, "source", ["doc_id", "leaf"]).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")

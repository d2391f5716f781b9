"""Each corpus operator bound to a folder of landed tables: `job(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    best_fit,
    block_search,
    language,
    page_text,
    passage_quality,
    repeated_passages,
    simhash_groups,
    suffix_ranks,
    token_links,
    token_table,
    word_bpe,
)
from podium.session import new_job_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Text of a tokenizer file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token ids, read it back, and give each document's place, length and checksum."""
    path = new_job_dir(spark, "token-table")
    token_table.write_token_table(read_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    return token_table.read_token_table(spark, path).select(
        "doc_id", "start", "n_tokens", token_table.ids_crc32(F.col("token_ids")).alias("ids_crc32"))


def document_word_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text decoded from them."""
    return word_bpe.encode_and_decode(read_table(spark, folder, "documents"),
                                      tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over four-word shingles and its group within four bits."""
    return simhash_groups.simhash_groups(read_table(spark, folder, "documents"), shingle=4, distance=4)


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many stand in repeats of an earlier one, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    # Texts without repeats keep their white space; the digest is of words joined by one space.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, with the third of documents that the model never learned from marked."""
    docs = read_table(spark, folder, "documents")
    model = passage_quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", passage_quality.held_out().alias("held_out"),
                         passage_quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return (page_text.extract_pages(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page's main text, by text, markup, address and host."""
    pages = read_table(spark, folder, "pages")
    texts = page_text.extract_pages(
        pages.withColumn("declared", F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang=.?([a-z]{2,3})", 1))),
        columns=("page_id", "url", "declared"))
    model = language.fit_languages(read_table(spark, folder, "documents"))
    host = F.lower(F.regexp_extract("url", r"://([^/:?#]+)", 1))
    path_code = F.lower(F.regexp_extract("url", r"://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1))
    address = F.when(path_code != "", path_code).otherwise(F.regexp_extract(host, r"\.([a-z]{2})$", 1))
    domain = F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)
    return (language.identify(texts, model, "text", F.col("declared"), address, host, domain)
            .select("page_id", "url", "language", "confidence"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 words."""
    return best_fit.pack(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    return block_search.nearest(read_table(spark, folder, "embeddings"), every=50, k=5)


def document_aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up in every document."""
    pieces = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return token_links.align_tokens(read_table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), pieces)


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document in strings of 200 that also begin elsewhere, and a digest of the rest."""
    cut = suffix_ranks.remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"), length=200,
                                             finish=lambda kept: F.sha2(kept, 256))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.col("repeats.kept").alias("kept_sha256"))

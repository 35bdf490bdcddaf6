"""Each operator applied to the whole of its table, one row for each thing it finds or decides.

Every function takes (spark, data_dir); ``data_dir`` holds one Parquet table
for each name, such as ``documents``. Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import (language_id, license_scan, line_dedup, personal_data, piece_encoding, secret_scan,
                           sequence_packing, simhash, vector_search, web_archive)
from basketlab.llm.spans import basic_digest, count_kind, joined

SHINGLE_WORDS = 3
MOST_BITS = 3


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    s = F.col(spans)
    return found.select("doc_id", *[count_kind(s, k).alias(f"n_{k}") for k in kinds],
                        basic_digest(s).alias("base_sha256"), joined(s).alias("spans"),
                        F.coalesce(F.array_max(F.transform(s, lambda x: x["score"])), F.lit(0.0)).alias("max_score"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(personal_data.find_personal_data(docs), "personal_data", personal_data.KINDS[:4])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(secret_scan.find_secrets(docs), "secrets", secret_scan.KINDS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_id.train_profiles(docs.filter(~held_out), key=F.col("doc_id"))
    return language_id.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record states it, after writing and reading all archives."""
    archives = web_archive.write_archives(table(spark, data_dir, "pages"), web_archive.archive_folder(spark))
    return web_archive.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "sound")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = license_scan.find_licenses(docs).select("doc_id", "licenses.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "open")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = sequence_packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's sub-word ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.col("ids")
    return piece_encoding.encode(docs, model).select("doc_id", "ids").select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(piece_encoding.decode(ids, model), 256).alias("decoded_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that at least three documents share; the last of these keeps them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.without_repeats(docs, line_dedup.build(docs, least=3, shortest=20))
    return kept.select("doc_id", "deduplicated.n_lines", "deduplicated.n_dropped",
                       F.sha2("deduplicated.text", 256).alias("kept_sha256"))

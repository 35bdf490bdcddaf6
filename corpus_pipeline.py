"""A corpus pipeline: from raw documents to packed token sequences.

``run`` applies ``STAGES`` in order to the table ``documents``. Each stage
works on all that the one before kept; its result is written to the shared
folder and read again. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import language_id, secret_scan, sequence_packing, simhash
from basketlab.llm.queries import MOST_BITS, SHINGLE_WORDS, table, tokenizer_file
from basketlab.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with any letter; those without a language in ``lang`` get the one that their text is nearest to.

    Where no document is labelled, no language can be told apart, and ``lang`` stays null.
    """
    profiles = language_id.train_profiles(docs, key=F.col("doc_id"))
    named = language_id.identify(docs, profiles, out="_language")
    known = F.col("_language.lang") != language_id.UNKNOWN
    lang = F.coalesce("lang", F.when(known, F.col("_language.lang")))
    return named.filter(known | F.col("text").rlike(r"\p{L}")).withColumn("lang", lang).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, SHINGLE_WORDS, MOST_BITS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` of the new text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences, with each piece's place."""
    return sequence_packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

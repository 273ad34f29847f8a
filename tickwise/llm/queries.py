"""The operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwise.llm.bpe import encode_texts
from tickwise.llm.exact_duplicates import exact_duplicates
from tickwise.llm.fingerprints import similar_fingerprints
from tickwise.llm.language_id import fit_language_model, identify_languages
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import pack_documents
from tickwise.llm.quality_rules import passes, text_counts
from tickwise.llm.sharding import shard_documents
from tickwise.llm.shared_passages import shared_passages
from tickwise.llm.token_counts import token_counts
from tickwise.llm.whitening import quantised, whitened_components
from tickwise.sources.tables import read_table

#: The token that ends a document in packed sequences.
END_ID = 2


def word_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rank_vocabulary() -> str:
    """The byte-level rank file in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose two-word shingles overlap by four fifths or more, with each group's smallest id."""
    return near_duplicates(documents(spark, data_dir), shingle_words=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, whether it is too short or repeats itself too much, and whether to keep it."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = text_counts(documents(spark, data_dir)).withColumn("base_failed", failed)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & passes()).alias("kept"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which one of them stays."""
    return exact_duplicates(documents(spark, data_dir))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of what they decode to."""
    encoded = encode_texts(documents(spark, data_dir), word_vocabulary(), decoded=True)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), word_vocabulary(), end_id=END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens and bytes each document has under a unigram vocabulary."""
    return token_counts(documents(spark, data_dir), rank_vocabulary())


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return (shard_documents(documents(spark, data_dir))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def held_out() -> Column:
    """The third of all documents that no language is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that has seen two thirds of them."""
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, exactly or nearly."""
    return shared_passages(documents(spark, data_dir))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id among those it is linked with in steps of 4 bits."""
    return similar_fingerprints(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 directions in which all of them vary most, in steps of a 64th."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whitened_components(embeddings.select("vec_id", quantised("embedding", offset=1_000_000).alias("vector")))

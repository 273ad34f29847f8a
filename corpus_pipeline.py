"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that are left and the data folder,
and returns the documents to go on with; the last returns packed pieces.
``run`` writes what a stage returns to the shared checkpoint folder and reads it
again, so no stage runs twice when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm.exact_duplicates import without_exact_duplicates
from tickwise.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from tickwise.llm.near_duplicates import without_near_duplicates
from tickwise.llm.packing import pack_documents
from tickwise.llm.queries import END_ID, documents, held_out, word_vocabulary
from tickwise.llm.shared_passages import without_shared_passages
from tickwise.session import work_dir

#: A language that is less certain than this is no language the model knows.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach; texts without letters go."""
    model = fit_language_model(docs.where(~held_out()))
    # Columns that documents bring under the names of the prediction step aside for it.
    own = {name: f"own {name}" for name in ("lang_pred", "score")}
    found = identify_languages(docs.withColumnsRenamed(own), model)
    kept = found.where((found.lang_pred != UNKNOWN) & (found.score >= LEAST_SCORE))
    return kept.select(*[F.col(own[name.lower()]).alias(name) if name.lower() in own else name for name in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has as well."""
    return without_shared_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 4096."""
    return pack_documents(docs, word_vocabulary(), end_id=END_ID)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("shared passages", first_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

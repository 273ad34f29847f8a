"""Language identification with a sparse linear model on character n-grams.

A text is its hashed character 2- and 3-grams, each weighted by its share of
the text (TF) and its rarity among labelled documents (IDF).  A multinomial
logistic regression is fitted by following the regularised leader (FTRL), whose
L1 penalty leaves most weights at exactly 0 and whose L2 penalty bounds the
rest.  A temperature, fitted on documents set aside, makes the scores honest
probabilities.

IDF is counted over all labelled documents.  The regression is fitted on a
bounded number of documents per language, drawn by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickwise.llm.batches import text_parts
from tickwise.llm.worker_state import release

BITS = 16
ORDERS = (2, 3)
#: Characters hashed at once; longer texts go through in slices that overlap by an n-gram.
SLICE = 1 << 20
#: Shares of a text are small; in this unit the penalties and steps have the usual size.
SCALE = 10
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}").search


class LanguageModel(NamedTuple):
    """Labels, and for each hashed n-gram and label the weight of one occurrence per character."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def grams(text: str) -> Iterator[np.ndarray]:
    """The hashed n-grams of a whole text, a space before and after it, in slices of bounded size."""
    text = f" {text.lower()} "
    for start in range(0, max(1, len(text) - 1), SLICE):
        letters = np.frombuffer(text[max(0, start - max(ORDERS) + 1) : start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        seen = min(start, max(ORDERS) - 1)
        for order in ORDERS:
            # Of the overlap, only n-grams that end in this slice are new.
            part = letters[max(0, seen - order + 1) :]
            keys = np.full(max(0, len(part) - order + 1), order, dtype=np.uint32)
            for k in range(order):
                keys = (keys + part[k : k + len(keys)]) * np.uint32(0x9E3779B1)
                keys ^= keys >> np.uint32(15)
            yield keys >> np.uint32(32 - BITS)


def fit_language_model(labelled: DataFrame, per_language: int = 1000, updates: int = 10_000) -> LanguageModel:
    """Learn the languages of ``labelled`` (``doc_id``, ``text``, ``lang``; other columns are ignored).

    Rows with a null text or language are left out.  ``per_language`` bounds the
    documents per language that the regression sees, about; everything that is
    gathered is bounded by it and by the number of n-gram hashes.  They are gone
    through until about ``updates`` steps are made.  Without any labelled row
    the model has no labels.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)

    found = rows.select("text").mapInArrow(_document_frequencies, "gram int, n bigint").groupBy("gram").agg(F.sum("n")).collect()
    frequency = np.zeros(1 << BITS)
    frequency[[row[0] for row in found]] = [row[1] for row in found]
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    share = F.element_at(F.create_map(*[F.lit(x) for lang in labels for x in (lang, per_language / sizes[lang])]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < share * (1 << 30)
    sample = rows.where(drawn).select(F.xxhash64("doc_id", F.lit("order")).alias("key"), "lang", "text")
    sample = sample.mapInArrow(_features, "key bigint, lang string, grams binary, counts binary").collect()
    examples = []
    for row in sorted(sample, key=lambda row: (row["key"], row["lang"])):
        at, counts = np.frombuffer(row["grams"], np.uint16), np.frombuffer(row["counts"], np.float32)
        examples.append((at, counts * idf[at], labels.index(row["lang"])))
    held = len(examples) // 5
    learned = examples[held:]
    weights, bias = _follow_the_leader(learned, len(labels), -(-updates // max(1, len(learned))))
    temperature = _calibrate(examples[:held], weights, bias)
    return LanguageModel(labels, (weights * idf[:, None] * SCALE).astype(np.float32), bias, temperature)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each n-gram occurs."""
    release()
    total = np.zeros(1 << BITS, dtype=np.int64)
    for batch in text_parts(batches, 0):
        for text in batch.column(0).to_pylist():
            seen = np.zeros(1 << BITS, dtype=bool)
            for keys in grams(text):
                seen[keys] = True
            total += seen
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["gram", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each text and how often they occur, per n-gram of the text."""
    for batch in text_parts(batches, 2):
        places, shares = [], []
        for text in batch.column(2).to_pylist():
            counts = sum(np.bincount(keys, minlength=1 << BITS) for keys in grams(text))
            at = np.flatnonzero(counts)
            places.append(at.astype(np.uint16).tobytes())
            shares.append((counts[at] * (SCALE / counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(places, pa.binary()), pa.array(shares, pa.binary())],
                                         names=["key", "lang", "grams", "counts"])


def _follow_the_leader(examples: list[tuple], labels: int, epochs: int, rate: float = 1.0,
                       l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal with elastic-net penalties; the last row of the tables is the bias."""
    lead, squares = np.zeros(((1 << BITS) + 1, labels)), np.zeros(((1 << BITS) + 1, labels))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for grams_at, values, label in examples:
            at, x = np.append(grams_at.astype(np.int64), 1 << BITS), np.append(values, 0.1)
            w = leader(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            after = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(after) - np.sqrt(squares[at])) / rate * w
            squares[at] = after
    weights = leader(slice(None))
    return weights[:-1], weights[-1] * 0.1


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _calibrate(examples: list[tuple], weights: np.ndarray, bias: np.ndarray) -> float:
    """The temperature that gives documents set aside the greatest likelihood; 1 without any.

    As if one more document than was seen had been wrong, or scores would reach
    1 whenever all are right.
    """
    if not examples:
        return 1.0
    logits = np.array([x @ weights[at] + bias for at, x, _ in examples])
    right = np.arange(len(examples)), np.array([label for _, _, label in examples])

    def loss(temperature: float) -> float:
        chances = np.log(_softmax(logits / temperature) + 1e-12)
        return -chances[right].sum() - chances.mean()

    return float(min(np.geomspace(0.05, 50, 200), key=loss))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (a label of the model) and ``score`` (its probability) to every row of ``docs``.

    Only the whole ``text`` is looked at.  Other columns stay, but for earlier
    ones of these two names.  A text that is null or has no letter is ``und``
    with a score of 0, and so is every text if the model has no labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, weights, bias, temperature = shared.value
        columns = np.ascontiguousarray(weights.T)
        for batch in text_parts(batches, "text"):
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if not labels or text is None or not _LETTER(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, sums = 0, np.zeros(len(labels))
                for keys in grams(text):
                    total += len(keys)
                    sums += [column[keys].sum(dtype=np.float64) for column in columns]
                chances = _softmax((sums / total + bias) / temperature)
                names.append(labels[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(identify, schema)

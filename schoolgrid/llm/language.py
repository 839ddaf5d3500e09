"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  The weights are
learned online by follow-the-regularised-leader with an L1 and an L2 penalty,
which leaves most of them at zero, and a temperature fitted on examples set
aside turns the outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.texts import distinct_sample, quoted, slices

BUCKETS = 1 << 13
LONGEST = 3
# Texts that the weights are learned from, at most; document frequencies count all training texts.
TRAINING_TEXTS = 2_000
EPOCHS = 3
# Step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
# Characters handled at a time, so that a very long text needs little memory.
PART = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each bucket occur in the whole text, in lower case."""
    counts = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for start in range(0, len(text), PART):
        points = np.frombuffer(text[start:start + PART + LONGEST - 1].encode("utf-32-le"), np.uint32)
        n_starts = min(PART, len(text) - start)
        gram = np.zeros(len(points), np.uint32)
        for n in range(LONGEST):
            gram = (gram[:len(points) - n] * np.uint32(0x01000193)) ^ (points[n:] * np.uint32(0x9E3779B1))
            counts += np.bincount(gram[:n_starts] >> np.uint32(19), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Weights per bucket and language, inverse document frequencies, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vector of length 1, with damped term frequencies."""
        x = np.log1p(counts) * self.idf
        return x / (np.linalg.norm(x) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; UNDETERMINED and 0 for a text without letters."""
        if not text or not LETTER.search(text) or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax(self.vector(ngram_counts(text)) @ self.weights / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(vectors: np.ndarray, target: np.ndarray, n_classes: int) -> tuple[np.ndarray, float]:
    """Weights learned from four fifths of the examples, and the temperature that suits the rest best."""
    z, n = np.zeros((2, vectors.shape[1], n_classes))
    aside = np.arange(len(target)) % 5 == 4

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i in np.flatnonzero(~aside):
            at = np.flatnonzero(vectors[i])
            x, w = vectors[i, at], weights(at)
            error = softmax(x @ w)
            error[target[i]] -= 1
            gradient = np.outer(x, error)
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    w = weights(slice(None))
    if not aside.any():
        return w, 1.0
    outputs, right = vectors[aside] @ w, target[aside]
    loss = lambda t: -np.log(softmax(outputs / t)[np.arange(len(right)), right] + 1e-12).mean()
    return w, float(min(np.geomspace(0.2, 5, 60), key=loss))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of text and lang; rows where either is null are left out.

    Document frequencies are counted over all rows, the weights are fitted on a
    sample of at most TRAINING_TEXTS different rows, as many of each language as
    there are or as fit.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                for t in part["text"].to_pylist():
                    total += ngram_counts(t) > 0
                texts += part.num_rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, BUCKETS), "texts": np.r_[texts, total]})

    found = labelled.mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    texts = np.zeros(BUCKETS + 1)
    for row in found.collect():
        texts[row.bucket + 1] = row.texts
    idf = np.log((1 + texts[0]) / (1 + texts[1:]))

    def count(column: pd.Series) -> pd.Series:
        return column.map(lambda t: ngram_counts(t).astype("<i4").tobytes())

    sample = distinct_sample(labelled, TRAINING_TEXTS, "lang").select("lang", F.pandas_udf(count, T.BinaryType())("text").alias("counts")).collect()
    model = LanguageModel(sorted({r.lang for r in sample}), np.zeros((BUCKETS, 0)), idf)
    if sample:
        vectors = np.stack([model.vector(np.frombuffer(r.counts, "<i4")) for r in sample])
        target = np.array([model.languages.index(r.lang) for r in sample])
        model.weights, model.temperature = fit(vectors, target, len(model.languages))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text.

    A null or empty text, or one without letters, is UNDETERMINED with score 0,
    as is every text if the model has learned no language.  Repeated rows get
    the same answer.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                languages, scores = zip(*map(model.predict, part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    columns = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    return columns.mapInArrow(run, T.StructType([columns.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                                                 T.StructField("score", T.DoubleType())]))

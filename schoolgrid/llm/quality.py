"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded, a gated attention learns from the document labels how much
each passage says about its document, and the weighted sum of the encodings is
scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.texts import quoted, slices, training_sample

PASSAGE = 1_000  # characters
# Documents that the weights are learned from, at most.
TRAINING_DOCS = 3_000
HIDDEN, ATTENTION = 16, 8
STEPS, RATE, DECAY = 400, 0.02, 1e-3

# Character classes whose neighbourhoods describe a passage; 0 is every other letter or sign.
CLASSES = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,;:", "!?", "'\"()-",
           "#$%&*+/<=>@[\\]^_`{|}~", "\t\x0b\x0c"]
FEATURES = len(CLASSES) ** 2 + 2


def _class_of() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for number, characters in enumerate(CLASSES):
        table[[ord(c) for c in characters]] = number
    return table


CLASS_OF = _class_of()


def passages(text: str) -> np.ndarray:
    """Features of each passage of a whole text, one row each; a text without characters is one empty passage.

    They are the shares of neighbouring character classes, and the variety and
    mean length of its words.
    """
    n = max(1, -(-len(text) // PASSAGE))
    kind = CLASS_OF[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)
    pairs = kind[:-1] * len(CLASSES) + kind[1:] + np.arange(max(len(kind) - 1, 0)) // PASSAGE * len(CLASSES) ** 2
    shares = np.bincount(pairs, minlength=n * len(CLASSES) ** 2).reshape(n, -1) / PASSAGE
    words = [text[k * PASSAGE:(k + 1) * PASSAGE].split() for k in range(n)]
    count = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    sizes = np.array([min(PASSAGE, len(text) - k * PASSAGE) for k in range(n)])
    full = np.maximum(sizes, 1)[:, None] / PASSAGE
    return np.hstack([np.sqrt(shares / full), (distinct / np.maximum(count, 1))[:, None],
                      np.log1p(sizes / np.maximum(count, 1))[:, None]]).astype(np.float32)


class QualityModel:
    """Encoder, gated attention and output weights, fitted by Adam on whole bags."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray):
        flat = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
        self.mean, self.scale = flat.mean(0), flat.std(0) + 0.01
        random = np.random.default_rng(7)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "what": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "weigh": (ATTENTION,), "score": (HIDDEN + 1,)}
        self.weights = {k: random.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
        self.trained = bool(bags)
        if bags:
            self._fit((flat - self.mean) / self.scale, np.array(list(map(len, bags))), labels)

    def _forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        w, starts = self.weights, np.cumsum(sizes) - sizes
        code = np.tanh(x @ w["encode"][:-1] + w["encode"][-1])
        what, gate = np.tanh(code @ w["what"]), 1 / (1 + np.exp(-code @ w["gate"]))
        raw = (what * gate) @ w["weigh"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * code, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return code, what, gate, attention, bag, score

    def _fit(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        w = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            code, what, gate, attention, bag, score = self._forward(x, sizes)
            error = (score - labels) / len(labels)
            to_bag = np.repeat(error[:, None] * w["score"][:-1], sizes, axis=0)
            gain = (to_bag * code).sum(1)
            to_raw = attention * (gain - np.repeat(np.add.reduceat(attention * gain, np.cumsum(sizes) - sizes), sizes))
            to_what = to_raw[:, None] * w["weigh"] * gate * (1 - what ** 2)
            to_gate = to_raw[:, None] * w["weigh"] * what * gate * (1 - gate)
            to_code = (attention[:, None] * to_bag + to_what @ w["what"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
            gradient = {"encode": np.vstack([x.T @ to_code, to_code.sum(0)]), "what": code.T @ to_what, "gate": code.T @ to_gate,
                        "weigh": (what * gate).T @ to_raw, "score": np.r_[bag.T @ error, error.sum()]}
            for k, g in gradient.items():
                g = g + DECAY * w[k] / len(w)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text; null counts as empty."""
        bags = [passages(t or "") for t in texts]
        return self._forward((np.concatenate(bags) - self.mean) / self.scale, np.array(list(map(len, bags))))[-1]


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents that have a label.

    docs: columns doc_id and text, null texts count as empty; labels: columns
    doc_id and quality (0 or 1, or null for no label).  At most TRAINING_DOCS
    labels are drawn first and sent to the documents, so no text is shuffled.
    A model without any labelled document has trained = False and its scores
    mean nothing.
    """
    def encode(column: pd.Series) -> pd.Series:
        return column.map(lambda t: passages(t or "").tobytes())

    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    rows = (docs.select("doc_id", "text").join(F.broadcast(training_sample(known, TRAINING_DOCS)), "doc_id").limit(TRAINING_DOCS)
            .select("quality", F.pandas_udf(encode, T.BinaryType())("text").alias("passages")).collect())
    return QualityModel([np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add to every row the probability that its whole text is of good quality.

    A null text counts as empty.  All other columns stay; one named like the
    new column is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(model.scores(part[text].to_pylist()))],
                                                 names=[*kept, score])

    kept = [c for c in docs.columns if c != score]
    schema = docs.select(*map(quoted, kept)).schema
    return docs.mapInArrow(run, T.StructType([*schema, T.StructField(score, T.DoubleType())]))

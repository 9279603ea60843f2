"""Text classification by support vectors over naive Bayes features.

A text's features are indicators of the n-grams it holds. Each is scaled by
its class log-count ratio, the logarithm of how much more often documents of
label 1 hold it than those of label 0, counted over all labelled rows. A
linear hinge-loss model is then fitted by dual coordinate descent on a sample
of about ``SAMPLE`` different labelled texts, a quarter of which is set aside to
turn margins into probabilities. A text weighs as much as it has labelled rows,
so a text that fills a third of them is one example and not a third of the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.counts import SLICED, added, sliced
from playmart.llm.words import SPACED, chunks, split_words, text_bytes

FEATURES = 1 << 18
SAMPLE = 8000
EPOCHS = 12
COST = 0.1
#: Turns a column of texts into each text's distinct feature numbers below FEATURES.
Featurize = Callable[[pa.Array], list[np.ndarray]]


def letter_grams(texts: pa.Array, size: int = 3) -> list[np.ndarray]:
    """Distinct runs of ``size`` bytes of each text, hashed; case and punctuation count."""
    data, at = text_bytes(texts)
    if len(data) < size:
        return [np.zeros(0, np.int64)] * len(texts)
    code = np.zeros(len(data) - size + 1, np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) ^ data[k : k + len(code)]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)
    return [np.unique(code[a : max(a, b - size + 1)]).astype(np.int64) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, copies: np.ndarray, ratio: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a linear model with hinge loss; the last one is the bias. Labels are 1 and -1; ``copies`` says how often each row counts."""
    scaled = [np.append(ratio[x], 1.0) for x in rows]
    places = [np.append(x, len(ratio)) for x in rows]
    square = np.array([float(x @ x) for x in scaled])
    # The rarer label weighs as much as the other.
    share = np.where(labels > 0, copies[labels > 0].sum(), copies[labels < 0].sum()) / copies.sum()
    most = cost * copies / (2 * share)
    weights, alpha, rng = np.zeros(len(ratio) + 1), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)).tolist():
            gradient = labels[i] * float(weights[places[i]] @ scaled[i]) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), most[i])
            if new != alpha[i]:
                weights[places[i]] += (new - alpha[i]) * labels[i] * scaled[i]
                alpha[i] = new
    return weights


def to_probability(margins: np.ndarray, labels: np.ndarray, copies: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that gives margins the likelihood of label 1."""
    x, y = np.stack((margins, np.ones(len(margins))), axis=1), labels > 0
    # Soft targets keep the curve finite when the margins part the labels.
    target = np.where(y, (copies[y].sum() + 1) / (copies[y].sum() + 2), 1 / (copies[~y].sum() + 2))
    now = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ now, -30, 30)))
        slope = x.T @ (copies * (p - target)) + 1e-3 * now
        now = now - np.linalg.solve((x * (copies * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(now[0]), float(now[1])


def repetition(texts: pa.Array) -> list[np.ndarray]:
    """How many words of each text follow themselves, in powers of two up to the count."""
    words = split_words(texts, SPACED)
    again = np.append(False, words.code[1:] == words.code[:-1])[: len(words.code)]
    total = np.concatenate(([0], np.cumsum(again)))
    return [np.arange(int(n).bit_length()) for n in np.diff(total[words.first])]


def style(texts: pa.Array) -> list[np.ndarray]:
    """Runs of three bytes, and repetition: what tells prose from junk in any language."""
    return [np.union1d(a, b) for a, b in zip(letter_grams(texts), repetition(texts))]


@dataclass
class Model:
    """Weight of each feature, and the curve from margins to probabilities.

    ``learned`` is false if there were no examples of both labels.
    """

    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    learned: bool = True

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        margins = np.array([float(self.weights[x].sum()) for x in rows]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def fit(labelled: DataFrame, featurize: Featurize, sample: int = SAMPLE) -> Model:
    """Fit a model to ``labelled`` (text, label); rows with another label than 0 and 1 are left out.

    Null texts count as empty ones. Texts of any length are read whole. Without
    rows of both labels every text gets the share of label 1, or 0.5 from an
    empty table.
    """
    labelled = labelled.where("label IN (0, 1)").select(F.col("label").cast("int").alias("label"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 1), np.int64)  # the last entry counts rows
        for batch in batches:
            for chunk in chunks(batch):
                for label, own in zip(chunk["label"].to_pylist(), featurize(chunk["text"])):
                    total[label, own] += 1
                    total[label, FEATURES] += 1
        yield from sliced(total.ravel())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                own = [x.astype("<u4").tobytes() for x in featurize(chunk["text"])]
                yield pa.RecordBatch.from_arrays([chunk["key"], chunk["label"], chunk["copies"], pa.array(own, pa.binary())], names=["key", "label", "copies", "features"])

    total = added(labelled.mapInArrow(count, SLICED), 2 * (FEATURES + 1)).reshape(2, -1)
    size = total[:, FEATURES]
    if not size.all():
        share = (size[1] + 0.5) / (size.sum() + 1) if not size.sum() else float(size[1] > 0)
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))), learned=False)
    ratio = np.log((total[1, :FEATURES] + 1) / (size[1] + 2)) - np.log((total[0, :FEATURES] + 1) / (size[0] + 2))
    key = F.xxhash64("text")
    different = labelled.agg(F.approx_count_distinct(key)).first()[0]
    chosen = labelled.where(F.pmod(key, F.lit(1_000_000)) < int(min(1.0, sample / max(different, 1)) * 1_000_000))
    chosen = chosen.groupBy(key.alias("key"), "label").agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
    examples = sorted(chosen.mapInArrow(features, "key long, label int, copies long, features binary").toLocalIterator(), key=lambda r: (r.key, r.label))
    rows = [np.frombuffer(r.features, "<u4").astype(np.int64) for r in examples]
    labels, copies = np.array([1 if r.label else -1 for r in examples]), np.array([float(r.copies) for r in examples])
    aside = np.arange(len(labels)) % 4 == 3
    own = coordinate_descent([x for x, a in zip(rows, aside) if not a], labels[~aside], copies[~aside], ratio)
    model = Model(own[:-1] * ratio, float(own[-1]), 1.0, 0.0)
    margins = np.array([float(model.weights[x].sum()) for x in rows]) + model.bias
    if len(np.unique(labels[aside])) == 2:  # few examples may leave none of a label for the curve
        model.slope, model.offset = to_probability(margins[aside], labels[aside], copies[aside])
    return model


def score(docs: DataFrame, model: Model, featurize: Featurize, keep_text: bool = False) -> DataFrame:
    """``docs`` (text and other columns) with ``score``, the probability of label 1, in place of the text or beside it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "score" and (keep_text or c != "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.RecordBatch.from_arrays([*(chunk[c] for c in names), pa.array(shared.value.score(featurize(chunk["text"])))], names=[*names, "score"])

    schema = docs.select(names).withColumn("score", F.lit(0.0).cast("double")).schema
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(run, schema)

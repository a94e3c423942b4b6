"""Quality scores of documents from a factorisation machine over hashed words and text structure."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.labelled import labelled_sample
from wifiprint.llm.tables import read_table, replace_columns
from wifiprint.llm.words import distinct, slices, split_words, text_bytes

#: Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 5000
#: A document counts as good from this score on.
GOOD_FROM = 0.3

_WORD_BITS = 15
_FACTORS = 8
_PASSES = 4
_BATCH = 256
_STEP = 0.05
_PENALTY = 1e-5

_UPPER, _DIGIT, _MARK, _SYMBOL, _LINE_END = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((5, 256), dtype=np.int8)
    kinds[_UPPER, 65:91] = 1
    kinds[_DIGIT, 48:58] = 1
    kinds[_MARK, list(b".,;:!?'\"()-")] = 1
    kinds[_SYMBOL, list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 1
    kinds[_LINE_END, 10] = 1
    return kinds


_KINDS = _byte_kinds()
#: Structure statistics, after the hashed words among the inputs.
_STATISTICS = len(_KINDS) + 6


def _structure(texts: pa.Array, row: np.ndarray, word: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, figures between about 0 and 1: shares of kinds of characters, length, word
    length, shares of distinct, of most frequent and of repeated neighbouring words."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    out = np.empty((n, _STATISTICS), dtype=np.float32)
    for i, kind in enumerate(_KINDS):
        out[:, i] = np.diff(np.append(0, np.cumsum(kind[data], dtype=np.int64))[offsets]) / size
    words = np.bincount(row, minlength=n)
    some = np.maximum(words, 1)
    most = np.zeros(n)
    np.maximum.at(most, rows, counts)
    again = np.bincount(row[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])], minlength=n)
    i = len(_KINDS)
    out[:, i] = np.log1p(words) / 10
    out[:, i + 1] = np.minimum(size / some / 20, 2)
    out[:, i + 2] = np.bincount(rows, minlength=n) / some
    out[:, i + 3] = most / some
    out[:, i + 4] = again / some
    out[:, i + 5] = words == 0
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse inputs of the model as (row, input, value), ordered by row."""
    found = split_words(texts)
    word, row, count = distinct(found.hash, found.row)
    value = np.log1p(count)
    value /= np.sqrt(np.maximum(np.bincount(row, value**2, len(texts)), 1e-9))[row]
    structure = _structure(texts, found.row, found.hash, row, count)
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), _STATISTICS)])
    inputs = np.concatenate(
        [(word >> np.uint64(64 - _WORD_BITS)).astype(np.int64), np.tile((1 << _WORD_BITS) + np.arange(_STATISTICS), len(texts))]
    )
    order = np.argsort(rows, kind="stable")
    return rows[order], inputs[order], np.concatenate([value, structure.ravel()]).astype(np.float32)[order]


@dataclass
class FactorisationMachine:
    """A bias, a weight per input, and a short vector per input whose inner products weigh pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, rows: np.ndarray, inputs: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` rows, and the vector sums they came from. All pairs are weighed in
        linear time: half of (sum of v x) squared, less the sum of (v x) squared."""
        # Every row has its structure statistics, so no row is empty here.
        starts = np.searchsorted(rows, np.arange(n))
        vx = self.vectors[inputs] * values[:, None]
        total = np.add.reduceat(vx, starts, axis=0)
        pairs = 0.5 * (total**2 - np.add.reduceat(vx**2, starts, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[inputs] * values, starts) + pairs, total

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [np.empty(0)]
        for part in slices(texts):
            odds, _ = self.sums(*features(part), len(part))
            parts.append(1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -30, 30))))
        return np.concatenate(parts)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray) -> FactorisationMachine:
    """A model of ``labels`` by weighted log-loss, from (inputs, values) per document."""
    rng = np.random.default_rng(7)
    size = (1 << _WORD_BITS) + _STATISTICS
    good = float((labels * weights).sum()) + 1
    bad = float(((1 - labels) * weights).sum()) + 1
    model = FactorisationMachine(
        float(np.log(good / bad)),
        np.zeros(size, dtype=np.float32),
        rng.normal(0, 0.05, (size, _FACTORS)).astype(np.float32),
    )
    if len(set(labels.tolist())) < 2:
        return model
    weights = weights / weights.mean()
    bias_seen, weights_seen, vectors_seen = 1e-6, np.full(size, 1e-6, np.float32), np.full((size, _FACTORS), 1e-6, np.float32)
    for _ in range(_PASSES):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), _BATCH):
            some = order[at : at + _BATCH]
            inputs, values = (np.concatenate([rows[i][k] for i in some]) for k in (0, 1))
            row = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
            odds, total = model.sums(row, inputs, values, len(some))
            error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]) * weights[some] / len(some)).astype(np.float32)
            by = np.argsort(inputs, kind="stable")
            inputs, values, row = inputs[by], values[by], row[by]
            starts = np.flatnonzero(np.append(True, inputs[1:] != inputs[:-1]))
            own = inputs[starts]
            slope = error[row] * values
            step = np.add.reduceat(slope, starts) + _PENALTY * model.weights[own]
            pull = slope[:, None] * (total[row] - model.vectors[inputs] * values[:, None])
            pull = np.add.reduceat(pull, starts, axis=0) + _PENALTY * model.vectors[own]
            weights_seen[own] += step**2
            vectors_seen[own] += pull**2
            model.weights[own] -= _STEP * step / np.sqrt(weights_seen[own])
            model.vectors[own] -= _STEP * pull / np.sqrt(vectors_seen[own])
            bias_seen += float(error.sum()) ** 2
            model.bias -= _STEP * float(error.sum()) / np.sqrt(bias_seen)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> FactorisationMachine:
    """A model fitted on at most ``per_class`` documents with ``labels.quality`` 1 and as many with 0.

    Executors turn the sample into sparse inputs; only these, a few kilobytes a document,
    reach the driver. Without labels of both classes the model returns the same score for all texts, but
    for a small random part."""
    sample = labelled_sample(docs, labels, "quality", per_class)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, column, value = features(part.column("text"))
                cuts = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("label"),
                        part.column("weight"),
                        pa.ListArray.from_arrays(cuts, pa.array(column.astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(value)),
                    ],
                    ["label", "weight", "inputs", "values"],
                )

    table = sample.mapInArrow(inputs, "label int, weight double, inputs array<int>, values array<float>").toArrow()
    label, weight = (table.column(i).to_numpy().astype(np.float64) for i in (0, 1))
    rows = [
        (i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(table.column(2), table.column(3), strict=True)
    ]
    return fit(rows, label, weight)


def _scorer(model: FactorisationMachine) -> Callable:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score.asNondeterministic()  # keeps filters on the score above it, so that texts are scored once


def score_quality(docs: DataFrame, model: FactorisationMachine, good_from: float = GOOD_FROM) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``good_from`` on).

    Only the text counts, the whole of it. Null and empty texts get the score of a text without
    words. Rows stay as they are, repeated ones too; existing columns of these two names
    are replaced."""
    scored = replace_columns(docs, {"score": _scorer(model)(F.col("text"))})
    return replace_columns(scored, {"predicted": (F.col("score") >= good_from).cast("int")})


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A fifth of the ids, marked ``held_out``, is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

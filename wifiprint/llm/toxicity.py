"""Toxicity categories predicted one after the other by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.labelled import labelled_sample
from wifiprint.llm.tables import read_table, replace_columns
from wifiprint.llm.words import distinct, letter_edges, slices, split_words

#: Labelled documents of each class that the chain is fitted on, at most.
PER_CLASS = 6000
#: A document is toxic from this probability on.
TOXIC_FROM = 0.5
#: Narrower categories: documents labelled toxic that hold one of these words. The chain
#: predicts them first, and ``toxic`` itself last.
CATEGORIES = {
    "insult": ("idiot", "moron", "loser", "clown", "scum"),
    "contempt": ("stupid", "pathetic", "worthless", "disgusting", "trash"),
}

#: Word beginnings (in bytes) that are inputs beside whole words, for inflected forms.
_BEGINNINGS = (4, 5, 6)
_INPUTS = 250
_FOLDS = 5
_RIDGE = 1.0
_STEPS = 8


def _word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without punctuation around them, and word beginnings, and their rows."""
    words = split_words(texts, _BEGINNINGS, letter_edges)
    hashes = [words.hash, *(h + np.uint64(i + 1) for i, h in enumerate(words.prefixes))]
    return np.concatenate(hashes), np.tile(words.row, len(hashes))


@dataclass
class Chain:
    """Linear models over word inputs; each also sees the probabilities of those before it."""

    categories: list[str]
    #: Sorted hashes of the words that are inputs.
    words: np.ndarray
    #: Per category: the bias, a weight per word, a weight per earlier category.
    weights: list[np.ndarray]

    def table(self, texts: pa.Array) -> np.ndarray:
        """Which of the words each text holds, anywhere in it."""
        out = np.zeros((len(texts), len(self.words)))
        if len(self.words):
            hashes, rows = _word_inputs(texts)
            bits = np.zeros(1 << 16, dtype=bool)
            bits[(self.words >> np.uint64(48)).astype(np.int64)] = True
            maybe = bits[(hashes >> np.uint64(48)).astype(np.int64)]
            hashes, rows = hashes[maybe], rows[maybe]
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            out[rows[hit], at[hit]] = 1
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        parts = [np.empty((0, len(self.categories)))]
        for part in slices(texts):
            inputs = self.table(part)
            for i, weights in enumerate(self.weights):
                inputs = np.column_stack([inputs, _predict(inputs, weights)])
            parts.append(inputs[:, len(self.words) :])
        return np.concatenate(parts)


def _predict(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + inputs @ weights[1:], -30, 30)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bias and weights of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    out = np.zeros(x.shape[1])
    out[0] = np.log(((labels * weights).sum() + 1) / (((1 - labels) * weights).sum() + 1))
    ridge = np.full(len(out), _RIDGE)
    ridge[0] = 1e-6
    for _ in range(_STEPS if 0 < labels.sum() < len(labels) else 0):
        p = _predict(inputs, out)
        slope = x.T @ (weights * (p - labels)) + ridge * np.append(0, out[1:])
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        out -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return out


def fit_links(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``labels``. While fitting, a later model sees out-of-fold
    probabilities of the earlier categories, as trustworthy as those it will see in use."""
    fold = np.arange(len(inputs)) % _FOLDS
    links = []
    for label in labels.T:
        links.append(fit_logistic(inputs, label, weights))
        unseen = np.zeros(len(inputs))
        for k in range(_FOLDS):
            rest = fold != k
            unseen[~rest] = _predict(inputs[~rest], fit_logistic(inputs[rest], label[rest], weights[rest]))
        inputs = np.column_stack([inputs, unseen])
    return links


def _telling_words(sample: DataFrame) -> np.ndarray:
    """The word inputs most unevenly spread over toxic and other documents, by chi-squared."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                label = part.column("label").to_numpy().astype(bool)
                word, row, _ = distinct(*_word_inputs(part.column("text")))
                word, at = np.unique(word, return_inverse=True)
                toxic = np.bincount(at, label[row], len(word)).astype(np.int64)
                counts = [word.view(np.int64), toxic, np.bincount(at, minlength=len(word)) - toxic]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts], ["word", "toxic", "other"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    a, b = F.col("toxic") / max(sizes.get(1, 0), 1), F.col("other") / max(sizes.get(0, 0), 1)
    spread = (a - b) * (a - b) / (a + b)
    top = (
        sample.mapInArrow(count, "word long, toxic long, other long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 3")
        .where(a > 2 * b)
        .orderBy(spread.desc(), "word")
        .limit(_INPUTS)
        .collect()
    )
    return np.sort(np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Sequence[str]] = CATEGORIES,
    per_class: int = PER_CLASS,
) -> Chain:
    """A chain fitted on at most ``per_class`` documents with ``labels.toxic`` 1 and as many with 0.

    Executors count the sample's words and look up the chosen ones; the driver gets one
    short row per sampled document. Without labels of both classes all documents get the same
    probability."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    narrow = [F.col("text").rlike(rf"(?i)\b({'|'.join(words)})").cast("int") * F.col("label") for words in categories.values()]
    chain = Chain([*categories, "toxic"], _telling_words(sample), [])

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                packed = [x.tobytes() for x in chain.table(part.column("text")).astype(np.int8)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("marks"), part.column("weight"), pa.array(packed, pa.binary())], ["marks", "weight", "inputs"]
                )

    marks = F.transform(F.array(*narrow, F.col("label")), lambda x: F.coalesce(x, F.lit(0))).alias("marks")
    table = (
        sample.select("text", marks, "weight")
        .mapInArrow(inputs, "marks array<int>, weight double, inputs binary")
        .toArrow()
    )
    n = table.num_rows
    packed = np.frombuffer(b"".join(table.column("inputs").to_pylist()), dtype=np.int8)
    found = packed.reshape(n, len(chain.words)).astype(np.float64)
    marked = np.array(table.column("marks").to_pylist(), dtype=np.float64).reshape(n, len(chain.categories))
    chain.weights = fit_links(found, marked, table.column("weight").to_numpy().astype(np.float64))
    return chain


def _scorer(chain: Chain) -> Callable:
    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = chain.probabilities(texts)
        cuts = np.arange(len(texts) + 1, dtype=np.int32) * len(chain.categories)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.ravel()))

    return score.asNondeterministic()  # keeps filters on the result above it, so that texts are scored once


def score_toxicity(docs: DataFrame, chain: Chain, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with ``toxicity``, a struct of one probability per category, and ``is_toxic``.

    Whole texts are read. Null and empty texts hold no telling word and get the probabilities
    of such a text. Repeated rows are scored alike. Existing columns of these two names are replaced."""
    scored = replace_columns(docs, {"toxicity": _scorer(chain)(F.col("text"))})
    named = F.struct(*(F.col("toxicity")[i].alias(name) for i, name in enumerate(chain.categories)))
    scored = replace_columns(scored, {"toxicity": named})
    return replace_columns(scored, {"is_toxic": F.col("toxicity.toxic") >= toxic_from})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each toxicity category for every document, and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "toxicity.*", "is_toxic")

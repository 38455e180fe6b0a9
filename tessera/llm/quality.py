"""Text quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse vector of a few random +1 and
-1, and describes a word by the sum of the fixed vectors of its neighbours over
the whole corpus.  That needs one pass, adds up across tasks and has a size
set in advance.  Words are hashed to a fixed number of rows; next to the word
itself its shape (which kinds of characters it starts and ends with, capitals,
a repeat of the word before) has a row too, which covers rare words.

A document is the mean of its word vectors beside that of its shape vectors.
A two-layer network, trained on a bounded sample of labelled documents, turns
it into a score, and a temperature fitted on documents that the network has
not seen turns the score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.partial_sums import ROWS_TYPE, matrix_rows, summed_matrix
from tessera.llm.words import Stretch, WordHasher

WORD_ROWS = 4096
SHAPE_ROWS = 256
ROWS = WORD_ROWS + SHAPE_ROWS
WIDTH = 64
NONZERO = 4
REACH = 2
HIDDEN = 32
EPOCHS = 60
#: Labelled documents that the network is fitted on at most, drawn by a hash of their id.
SAMPLE = 20_000
FOLDS = 5
ACCEPT = 0.3

#: Kinds of bytes in a shape: lower-case and other letters, capitals, digits; the rest stand for themselves.
_KIND = np.array([1 if 97 <= b <= 122 or b > 127 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else b
                  for b in range(256)])
_SMALL = np.array([97 <= b <= 122 for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_REPEAT = ROWS - 1


def word_rows(found: Stretch) -> tuple[np.ndarray, np.ndarray]:
    """For each word the row of the word and the row of its shape.

    A shape is the kinds of the first and the last byte, and whether the word
    is written in capitals; a word equal to the one before it is a repeat.
    """
    words = (found.hashes % np.uint64(WORD_ROWS)).astype(np.int64)
    first, last = _KIND[found.data[found.starts]], _KIND[found.data[found.ends - 1]]
    upper, lower = (np.concatenate([[0], np.cumsum(kind[found.data])]) for kind in (_CAPITAL, _SMALL))
    capitals = ((upper[found.ends] - upper[found.starts] > 1)
                & (lower[found.ends] == lower[found.starts]))
    shapes = WORD_ROWS + (first * 131 + last * 2 + capitals) * 40503 % 65521 % (SHAPE_ROWS - 1)
    same = (found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1])
    shapes[1:][same] = _REPEAT
    return words, shapes


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The fixed sparse vector of every row: which cells are not zero, and their signs."""
    rng = np.random.default_rng(seed)
    cells = np.stack([rng.choice(WIDTH, NONZERO, replace=False) for _ in range(ROWS)])
    return cells, rng.choice([-1.0, 1.0], (ROWS, NONZERO))


def neighbour_sums(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of every row and the sum of its neighbours' index vectors.

    Words have words of the same text as neighbours, and shapes have shapes.
    """
    cells, signs = index_vectors()
    seen, sums = np.zeros(ROWS), np.zeros(ROWS * WIDTH)
    for found in WordHasher().stretches(texts):
        for rows in word_rows(found):
            seen += np.bincount(rows, minlength=ROWS)
            for step in range(1, REACH + 1):
                near = found.text[step:] == found.text[:-step]
                left, right = rows[:-step][near], rows[step:][near]
                for own, other in ((left, right), (right, left)):
                    at = own[:, None] * WIDTH + cells[other]
                    sums += np.bincount(at.ravel(), signs[other].ravel(), ROWS * WIDTH)
    return seen, sums.reshape(ROWS, WIDTH)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of every row, learned from all of ``docs``; zero for rows that never occur."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, cells = neighbour_sums(t for b in batches for t in b.iloc[:, 0])
        if seen.any():
            yield matrix_rows(seen, cells)

    seen, total = summed_matrix(docs.select(text).mapInPandas(sums, ROWS_TYPE), (ROWS, WIDTH))
    if not seen.any():
        return np.zeros((ROWS, WIDTH), np.float32)
    mean = total / np.maximum(seen, 1)[:, None]
    mean -= np.average(mean, axis=0, weights=seen)  # what all words have in common
    mean[seen == 0] = 0
    return (mean / np.maximum(np.linalg.norm(mean, axis=1), 1e-9)[:, None]).astype(np.float32)


def pooled(texts: pd.Series, vectors: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row per text: the mean vector of its words beside that of their shapes; zeros without words."""
    out, length = np.zeros((len(texts), 2, WIDTH), np.float32), np.zeros((len(texts), 1, 1), np.float32)
    for found in hasher.stretches(texts):
        words, shapes = word_rows(found)
        for low in np.unique(found.text // 256) * 256:  # a table of counts for so many texts at a time
            at = slice(*np.searchsorted(found.text, (low, low + 256)))
            text = found.text[at] - low
            n = text[-1] + 1
            for half, rows, first, wide in ((0, words, 0, WORD_ROWS), (1, shapes, WORD_ROWS, SHAPE_ROWS)):
                counts = np.bincount(text * wide + rows[at] - first, minlength=n * wide).reshape(n, wide)
                out[low:low + n, half] += counts.astype(np.float32) @ vectors[first:first + wide]
            length[low:low + n, 0, 0] += np.bincount(text, minlength=n)
    return (out / np.maximum(length, 1)).reshape(len(texts), 2 * WIDTH)


@dataclass
class Network:
    """Two layers with a calibrated temperature, on standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Network:
    """Train on four fifths of the rows (Adam, log loss) and fit the temperature on the rest.

    Without labels the network answers one half, with labels of one kind close
    to that label's value.
    """
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    prior = (y.sum() + 0.5) / (len(y) + 1)
    params = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.array(np.log(prior / (1 - prior)))]
    if len(np.unique(y)) < 2:
        return Network(np.zeros(width), np.ones(width), *params)
    order = rng.permutation(len(y))
    fit, rest = order[len(y) // 5:], order[:len(y) // 5]
    mean, scale = x[fit].mean(0), x[fit].std(0) + 1e-3
    params[2] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), len(fit) // 64 + 1):
            step += 1
            z = (x[rows] - mean) / scale
            h = np.tanh(z @ params[0] + params[1])
            off = (1 / (1 + np.exp(-(h @ params[2] + params[3]))) - y[rows]) / max(1, len(rows))
            back = np.outer(off, params[2]) * (1 - h * h)
            grads = [z.T @ back + 1e-4 * params[0], back.sum(0), h.T @ off + 1e-4 * params[2], off.sum()]
            for i, (g, (m, v)) in enumerate(zip(grads, moments)):
                m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                moments[i] = m, v
                params[i] = params[i] - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net = Network(mean, scale, *params)
    if len(rest):
        logits = net.logits(x[rest])
        loss = lambda t: np.logaddexp(0, np.where(y[rest] == 1, -logits, logits) / t).mean()
        net.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return net


def fold(key: str | Column) -> Column:
    """The fold of a document by the checksum of its id; fold 0 is held out from all fitting."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", out: str = "score", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that a text is of label 1.

    Word vectors come from all of ``docs``, the network from at most ``sample``
    documents whose label is 0 or 1 and whose fold is not 0.  Only the text
    enters the score; missing and empty texts get the score of an empty text.
    An existing column ``out`` is replaced.
    """
    vectors = word_vectors(docs, text)
    known = (labels.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
             .filter((fold("_key") != 0) & F.col("_label").isin(0, 1)))
    drawn = known.orderBy(F.xxhash64("_key"), "_key", "_label").limit(sample)

    @F.pandas_udf("array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            yield pd.Series(list(pooled(texts, vectors, hasher)), dtype=object)

    labelled = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                .join(F.broadcast(drawn), "_key").select("_key", "_label", features("_text").alias("x"))
                .toPandas().sort_values(["_key", "_label"], kind="stable"))
    x = np.stack(labelled["x"]) if len(labelled) else np.zeros((0, 2 * WIDTH), np.float32)
    network = fit_network(x, labelled["_label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            yield pd.Series(network.probability(pooled(texts, vectors, hasher)))

    return docs.withColumn(out, score(F.col(text)))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, the score, and whether it is accepted."""
    return score_quality(docs.select("doc_id", "text"), labels).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; the columns stay."""
    return (score_quality(docs, labels, out="_score").filter(F.col("_score") >= ACCEPT)
            .select(*docs.columns))

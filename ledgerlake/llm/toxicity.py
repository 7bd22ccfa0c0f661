"""Classifier chains over labelled documents: each label's model also sees the earlier labels.

The labels are predicted one after another by logistic regressions on the words of a text
(runs of letters and digits, A-Z as lower case, each counted once) and on its shape. The
probabilities of the earlier labels are further inputs. While a chain is fitted, these come
from models that did not see the document (out of fold), as they will when it is applied.

Null text is empty and gets the probabilities of a text without known words. Labels that
are null are left out of training. With no labelled document every probability is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import lowest_hashes
from ledgerlake.llm.text import BYTES, STEP, slices, utf8, words

#: Labelled documents that a chain is fitted on, at most; picked by hash of their id.
TRAINING_DOCUMENTS = 12_000
BUCKETS = 1 << 20
FOLDS = 4
#: Everything but ASCII letters and digits and the bytes of other letters separates words.
SEPARATES = ~(((BYTES >= 48) & (BYTES <= 57)) | ((BYTES | 32) >= 97) & ((BYTES | 32) <= 122) | (BYTES >= 128))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word bucket) of each row's distinct words, and a matrix of each row's shape."""
    hashes, ends = words(column, SEPARATES)
    count = np.diff(ends)
    row = np.repeat(np.arange(len(column)), count)
    pairs = np.unique(row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    data, at = utf8(column)
    size = np.diff(at)
    marks = np.concatenate([[0], np.cumsum(SEPARATES[data] & (data != 32))])
    distinct = np.bincount(pairs // BUCKETS, minlength=len(column))
    shape = np.stack([np.log1p(count) / 10, (marks[at[1:]] - marks[at[:-1]]) / np.maximum(size, 1),
                      distinct / np.maximum(count, 1), size / np.maximum(count, 1) / 10, np.ones(len(column))], 1)
    return pairs // BUCKETS, pairs % BUCKETS, np.minimum(shape, 5)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_one(row, word, dense, label, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """(weight per bucket, weights of the dense columns) of one regularised logistic regression.

    Only words whose presence and label go together beyond chance (chi-square above 20) get
    a weight, so that rare words of the sample do not sway other texts.
    """
    n, positive = len(label), label.sum()
    with_word = np.bincount(word, minlength=BUCKETS)
    both = np.bincount(word, label[row], BUCKETS)
    spread = with_word * (n - with_word) * positive * (n - positive) / max(n, 1)
    chi = (n * both - with_word * positive) ** 2 / np.maximum(spread, 1)
    chosen = np.flatnonzero((chi > 20) & (with_word >= 5))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    use = place[word] >= 0
    row, column = row[use], place[word][use]
    weights, extra = np.zeros(len(chosen)), np.zeros(dense.shape[1])
    speed_w, speed_d = np.full(len(chosen), 1e-8), np.full(dense.shape[1], 1e-8)
    for _ in range(steps):
        error = logistic(np.bincount(row, weights[column], n) + dense @ extra) - label
        slope = np.bincount(column, error[row], len(chosen)) + 0.5 * weights
        slope_d = error @ dense
        speed_w += slope**2
        speed_d += slope_d**2
        weights -= 0.5 * slope / np.sqrt(speed_w)
        extra -= 0.5 * slope_d / np.sqrt(speed_d)
    out = np.zeros(BUCKETS, np.float32)
    out[chosen] = weights
    return out, extra


def fit_chain(row, word, shape, labels: np.ndarray, fold: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """One model per column of ``labels``; each is given the out-of-fold probabilities before it."""
    models, dense = [], shape
    for label in labels.T:
        models.append(fit_one(row, word, dense, label))
        held_out = np.zeros(len(label))
        for k in range(FOLDS):
            inside = fold != k
            renumber = np.cumsum(inside) - 1
            use = inside[row]
            weights, extra = fit_one(renumber[row[use]], word[use], dense[inside], label[inside])
            score = np.bincount(row, weights[word], len(label)) + dense @ extra
            held_out[~inside] = logistic(score)[~inside]
        dense = np.column_stack([dense, held_out])
    return models


def learn_chain(
    docs: DataFrame,
    labels: DataFrame,
    names: list[str],
    id_col: str = "doc_id",
    text: str = "text",
    documents: int = TRAINING_DOCUMENTS,
):
    """Models for the label columns ``names`` in that order, fitted in one task on up to ``documents`` texts."""
    known = lowest_hashes(labels.select(F.col(id_col).alias("id"), *names).dropna(), documents)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(known), "id"
    )

    def fit(table: pa.Table) -> pa.Table:
        row, word, shape = features(table.column("text").combine_chunks())
        values = np.stack([table.column(n).to_numpy().astype(float) for n in names], 1)
        fold = np.random.default_rng(0).permutation(len(values)) % FOLDS
        models = fit_chain(row, word, shape, values, fold)
        found = [np.flatnonzero(w) for w, _ in models]
        return pa.table({
            "words": pa.array([f.tolist() for f in found], pa.list_(pa.int64())),
            "weights": pa.array([w[f].tolist() for f, (w, _) in zip(found, models)], pa.list_(pa.float64())),
            "dense": pa.array([d.tolist() for _, d in models], pa.list_(pa.float64())),
            "place": list(range(len(models))),
        })

    schema = "words array<long>, weights array<double>, dense array<double>, place long"
    return sorted(
        sample.withColumn("chain", F.lit(0)).groupBy("chain").applyInArrow(fit, schema).collect(), key=lambda r: r.place
    )


def predict_chain(docs: DataFrame, models: list, names: list[str], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, one probability column per label) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    if not models:
        return rows.select("id", *[F.lit(0.5).alias(n) for n in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(models), BUCKETS), np.float32)
        for own, model in zip(weights, models):
            own[np.array(model.words, np.int64)] = model.weights
        for batch in slices(batches, "text", STEP):
            row, word, dense = features(batch.column("text"))
            for own, model in zip(weights, models):
                score = np.bincount(row, own[word], batch.num_rows) + dense @ np.array(model.dense)
                dense = np.column_stack([dense, logistic(score)])
            found = [pa.array(x) for x in dense[:, -len(models) :].T.copy()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found], ["id", *names])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(predict, ", ".join([f"id {kind}", *[f"`{n}` double" for n in names]]))

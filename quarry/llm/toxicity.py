"""Score texts for toxicity with a linear classifier on character n-grams.

Features are the n-grams a text contains, each scaled by its naive Bayes log-count
ratio: the log of how much more often toxic texts contain it than others. Logistic
regression on the scaled features then weighs them against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.characters import bounded_sample, fold, grams, held_out
from quarry.llm.words import mix, slices
from quarry.session import shared_dir

SIZES = (4, 6)  # bytes of the smallest and the largest n-gram
TRAINING_TEXTS = 4000  # for each label, at most
FEATURES = 1024
LEAST_TEXTS = 5  # toxic training texts that must contain an n-gram
_MAYBE = 1 << 20


class Grams(NamedTuple):
    """A set of n-gram codes that can be looked up in every position of a text at once."""

    codes: np.ndarray  # sorted
    maybe: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Grams:
        maybe = np.zeros(_MAYBE, bool)
        maybe[mix(codes) & np.uint64(_MAYBE - 1)] = True
        return cls(codes, maybe)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, index of the n-gram) of everything that the texts contain, each pair once."""
        letters = fold(texts)
        pairs = []
        for codes in grams(letters.data, *SIZES):
            at = np.flatnonzero(self.maybe[mix(codes) & np.uint64(_MAYBE - 1)])
            index = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
            right = self.codes[index] == codes[at]
            text = np.searchsorted(letters.offsets, at[right], "right") - 1
            pairs.append(text * len(self.codes) + index[right])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.codes)))


class ToxicityModel(NamedTuple):
    grams: Grams
    weights: np.ndarray  # log-count ratio times regression weight
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; one without any known n-gram gets the bias alone."""
        margin = np.full(len(texts), self.bias)
        if len(self.weights):
            text, gram = self.grams.found(texts)
            margin += np.bincount(text, self.weights[gram], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _toxic_grams(sample: DataFrame) -> np.ndarray:
    """Codes of the n-grams that at least LEAST_TEXTS toxic training texts contain."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[np.ndarray] = []
            for i in range(batch.num_rows):
                found = grams(fold(batch.column("text")[i:i + 1]).data, *SIZES)
                counts.append(np.unique(np.concatenate(found)))
            if counts:
                codes, texts = np.unique(np.concatenate(counts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": pa.array(codes.view(np.int64)), "texts": pa.array(texts, pa.int64())})

    rows = (sample.filter("toxic = 1").select("text").mapInArrow(distinct, "code long, texts long")
            .groupBy("code").agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS).select("code"))
    return np.sort(rows.toArrow().column("code").to_numpy().astype(np.int64).view(np.uint64))


def _log_count_ratios(sample: DataFrame, known: Grams) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram, log of its share among toxic texts over its share among others, and the former share."""
    shared = sample.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(shared.value.codes)), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for start, texts in slices(batch.column("text")):
                text, gram = shared.value.found(texts)
                for label in (0, 1):
                    counts[label] += np.bincount(gram[toxic[start + text] == label], minlength=counts.shape[1])
        yield pa.RecordBatch.from_pydict({"counts": pa.array([counts.tobytes()], pa.binary())})

    parts = sample.select("text", "toxic").coalesce(8).mapInArrow(count, "counts binary").collect()
    counts = sum(np.frombuffer(bytes(r["counts"]), np.int64) for r in parts).reshape(2, -1) + 1.0
    toxic, other = counts[1] / counts[1].sum(), counts[0] / counts[0].sum()
    return np.log(toxic / other), toxic


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent; both labels weigh the same in total."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    weight = (0.5 / np.bincount(y.astype(int), minlength=2)[y.astype(int)]).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # power iteration: the largest curvature bounds the step
        probe = x.T @ (weight * (x @ probe))
        curvature = float(np.linalg.norm(probe)) or 1.0
        probe /= curvature
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - y)) + ridge * ahead
        new = ahead - slope / (curvature / 4 + ridge)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def training_documents(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(doc_id, text, toxic) of about ``training_texts`` documents of each label in ``labels`` (doc_id, toxic).

    Documents are chosen by their ids before any text is moved. So the chosen ids, a
    bounded number, go to the texts, and no text is shuffled.
    """
    shared_dir(docs.sparkSession)
    known = docs.filter("text is not null").select("doc_id").join(
        labels.select("doc_id", "toxic").filter("toxic in (0, 1)"), "doc_id").distinct().checkpoint()
    chosen = bounded_sample(known, "toxic", training_texts)
    return docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from (doc_id, text, toxic 0 or 1); rows without text or label are left out.

    About ``training_texts`` whole texts of each label are used, whatever the size of the
    table. The driver gets counts and, for each text, which of the FEATURES n-grams it
    contains. Without texts of both labels every score is the share of toxic rows.
    """
    shared_dir(labelled.sparkSession)
    known = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")) \
        .filter("text is not null and toxic in (0, 1)")
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    prior = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    none = ToxicityModel(Grams.of(np.zeros(0, np.uint64)), np.zeros(0), float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return none
    sample = bounded_sample(known, "toxic", training_texts).checkpoint()
    codes = _toxic_grams(sample)
    if not len(codes):
        return none
    ratios, share = _log_count_ratios(sample, Grams.of(codes))
    best = np.sort(np.argsort(-ratios * share, kind="stable")[:FEATURES])  # telling and frequent
    chosen, ratios = Grams.of(codes[best]), ratios[best]
    shared = labelled.sparkSession.sparkContext.broadcast(chosen)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                used = np.zeros((len(texts), len(shared.value.codes)), bool)
                used[shared.value.found(texts)] = True
                yield pa.RecordBatch.from_pydict({
                    "toxic": batch.column("toxic")[start:start + len(texts)],
                    "bits": pa.array([row.tobytes() for row in np.packbits(used, axis=1)], pa.binary())})

    rows = sample.select("text", "toxic").mapInArrow(features, "toxic int, bits binary").collect()
    bits = np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1, count=len(best)) * ratios.astype(np.float32)
    weights, bias = _regression(x, np.array([r["toxic"] for r in rows], np.float32))
    return ToxicityModel(chosen, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on).

    Whole texts are read; a NULL or empty text gets the score of a text without any known
    n-gram. Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                scores = shared.value.scores(texts)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[start:start + len(texts)],
                                                  "score": pa.array(scores, pa.float64()),
                                                  "predicted": pa.array(scores >= 0.5, pa.bool_()).cast(pa.int32())})

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled four fifths that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()).select("doc_id", "toxic")
    model = fit_toxicity(training_documents(docs, labels))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")

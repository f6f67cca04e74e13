"""Identify the language of texts with string kernels.

The kernel of two texts is the number of character n-grams of one to three bytes that
both contain, divided by the geometric mean of how many each contains (a blended
spectrum of n-gram presence). Nyström landmarks stand for the training texts, and
one-versus-rest ridge regression on the kernel values gives each language a score. A
batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.characters import bounded_sample, fold, grams, held_out
from quarry.llm.words import mix, slices

UNDETERMINED = "und"
BUCKETS = 1 << 14
TRAINING_TEXTS = 250  # for each language, at most
LANDMARKS = 32  # for each language, at most
RIDGE = 1e-3


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-gram buckets each text uses: texts x BUCKETS, boolean."""
    letters = fold(texts)
    used = np.zeros((len(texts), BUCKETS), bool)
    rows = letters.texts() * BUCKETS
    for codes in grams(letters.data, 1, 3):
        # A gram that runs into the next text holds the space between them, so it is near to none.
        used.ravel()[rows[:len(codes)] + (mix(codes) & np.uint64(BUCKETS - 1)).astype(np.int64)] = True
    return used


def _unit_rows(used: np.ndarray) -> np.ndarray:
    rows = used.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # BUCKETS x landmarks, unit columns
    weights: np.ndarray  # landmarks + 1 x languages

    def scores(self, used: np.ndarray) -> np.ndarray:
        """Each language's regression value, about 1 for its texts and -1 for others."""
        kernel = _unit_rows(used) @ self.landmarks
        return kernel @ self.weights[:-1] + self.weights[-1]


def fit_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows without text or lang are left out.

    A sample of about ``training_texts`` whole texts of each language is used; only their
    n-gram presence bits reach the driver, two kilobytes a text.
    """
    known = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = bounded_sample(known, "lang", training_texts)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                packed = np.packbits(presence(texts), axis=1)
                yield pa.RecordBatch.from_pydict({"lang": batch.column("lang")[start:start + len(texts)],
                                                  "bits": pa.array([row.tobytes() for row in packed], pa.binary())})

    rows = sorted((r["lang"], bytes(r["bits"])) for r in sample.mapInArrow(bits, "lang string, bits binary").collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((1, 0), np.float32))
    lang = np.array([languages.index(x) for x, _ in rows])
    used = np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1)
    x = _unit_rows(used)
    picks = [np.flatnonzero(lang == i) for i in range(len(languages))]
    picks = np.concatenate([p[np.linspace(0, len(p) - 1, min(len(p), LANDMARKS)).astype(int)] for p in picks])
    landmarks = x[picks].T.copy()
    k_nm, k_mm = (x @ landmarks).astype(float), (x[picks] @ landmarks).astype(float)
    target = np.where(lang[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = 1 / np.bincount(lang)[lang][:, None]  # every language counts alike
    design = np.hstack((k_nm, np.ones((len(x), 1))))
    penalty = np.zeros((len(picks) + 1,) * 2)
    penalty[:-1, :-1] = k_mm
    system = design.T @ (design * weight) + RIDGE * penalty + 1e-9 * np.eye(len(penalty))
    weights = np.linalg.solve(system, design.T @ (target * weight))
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names = np.array([*model.languages, UNDETERMINED], object)
    if len(names) == 1:
        return names.repeat(len(texts)), np.zeros(len(texts))
    scores = model.scores(presence(texts))
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    return (names[np.where(letters, scores.argmax(axis=1), -1)],
            np.where(letters, np.clip((scores.max(axis=1) + 1) / 2, 0, 1), 0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    Whole texts are read. A NULL text, one without any letter, or a model that knows no
    language gives ``und`` and score 0; ties go to the first language by name. Columns
    other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                lang, score = predict(shared.value, texts)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")[start:start + len(texts)],
                                                  "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, unchanged but for a missing ``lang``, which is filled in.

    A model that knows no language can't tell any: all texts with a letter then stay as they are.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("lang")
            for start, texts in slices(batch.column("text")):
                lang = pa.array(predict(shared.value, texts)[0], pa.string())
                part = batch.slice(start, len(texts))
                part = part.set_column(at, part.schema.field(at), pc.coalesce(part.column(at), lang.cast(part.column(at).type)))
                yield part.filter(pc.not_equal(lang, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

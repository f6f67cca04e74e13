"""A training corpus from raw documents, stage by stage.

Each stage gets what the one before kept. Its result is written as Parquet to the shared
folder and read again, so a lost executor or a failed run costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.characters import held_out
from quarry.llm.decontaminate import remove_benchmark_text
from quarry.llm.language import fit_languages, keep_identified
from quarry.llm.mixing import mixed_documents
from quarry.llm.similar import keep_one_of_each_group
from quarry.llm.tokens import encode_documents
from quarry.session import work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars of texts that a stage may have cut."""
    return docs.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and set ``lang`` to the one found where it is missing."""
    return keep_identified(docs, fit_languages(docs.filter(~held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _recounted(remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source up to its target; a document may come several times."""
    return _recounted(mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the token ids of the mix, and list where each document's ids lie."""
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

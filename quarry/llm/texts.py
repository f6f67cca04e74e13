"""The texts of some documents, without moving those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT_IDS = 1_000_000  # eight megabytes of ids


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``wanted`` (doc_id).

    Up to SENT_IDS ids are sent to every task, which then reads on only the texts it needs;
    more are joined by shuffling both tables.
    """
    wanted = wanted.distinct().checkpoint()
    few = wanted.count() <= SENT_IDS
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")

"""Training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that share the training rows, however many partitions the documents have.
TRAINING_TASKS = 8


def is_held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled documents (doc_id, text, label) outside the held-out part.

    Above that bound the labels are thinned evenly by a hash of their id, which also
    makes them few enough to broadcast, so only chosen texts are shuffled. Rows with a
    null label or text are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    known = known.where(chosen).select("doc_id", F.col(label).cast("double").alias("label"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(known), "doc_id").repartition(TRAINING_TASKS)

"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, classes: list,
                    per_class: int) -> tuple[pa.Table, dict]:
    """Texts of at most ``per_class`` labelled documents of each class, and each class's count.

    ``labels`` has ``doc_id`` and ``label``.  Held-out and unlabelled documents are left
    out; a document labelled twice counts with its largest label.  The choice depends on
    a hash of the doc_id, so it is the same in every run.
    """
    known = (labels.where(F.col(label).isin(classes) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = reduce(DataFrame.unionAll, [
        known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in classes])
    texts = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .join(chosen, "doc_id").select("text", "label").toArrow())
    return texts, counts

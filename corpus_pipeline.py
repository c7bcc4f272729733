"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a table.  ``run`` writes
every stage's result and hands it to the next, so a later failure repeats one stage.
All stages but the last return documents with their columns unchanged:

1. drop documents that the toxicity model rejects;
2. keep one document (the smallest doc_id) of each group of near duplicates;
3. blot out secrets;
4. repeat documents of wanted domains until the token shares are met;
5. pack the rest into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import jaccard, mixing, packing, secrets, toxicity
from cartwheel.sources.staging import staged
from cartwheel.llm.tokens import default_tokenizer
from cartwheel.operators.dimensions import broadcast_if_small


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 over five-word shingles.

    Where rows with different texts share a doc_id, each text is a document of its own, and
    stays only if no document with a doc_id to itself resembles it.  Rows without a doc_id
    all stay.
    """
    number = F.col("doc_id").cast("long")
    shared = staged(docs.where("doc_id is not null").groupBy(number.alias("_row")).count().where("count > 1").select("_row"))
    rows = docs.withColumn("_row", number)
    if not shared.isEmpty():
        # Numbers from 2**62 on: the smallest of a group stays, so these give way to all others.
        own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
        mark = broadcast_if_small(shared.withColumn("_shared", F.lit(True)))
        rows = rows.join(mark, "_row", "left").withColumn("_row", F.when(F.col("_shared"), own).otherwise(F.col("_row")))
    groups = jaccard.jaccard_groups(rows.where("_row is not null").select(F.col("_row").alias("doc_id"), "text"))
    copies = staged(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct())
    kept = rows.join(broadcast_if_small(copies), "_row", "left_anti")
    if not shared.isEmpty():
        kept = (kept.where(F.col("_shared").isNull())
                    .unionByName(kept.where("_shared").dropDuplicates(["_row"])))
    return kept.select(docs.columns)


def blot_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.redact_documents(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents at least once; those of wanted domains up to four times."""
    labels = mixing.labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mixing.mix_documents(docs, labels, mixing.TARGETS, lowest=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 1024."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blot_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs

"""Shards that can be skipped by several metadata columns at once.

Documents are ordered along a Hilbert curve through their metadata and cut into
runs of equal length.  Neighbours on the curve are neighbours in every dimension,
so each shard covers a small box of (language, source, size, doc_id), and a reader
that filters on any of them skips most shards by their minimum and maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import running_sum
from cartwheel.sources.staging import staged

BITS = 3
SHARDS = 24
ROWS_PER_BUCKET = 1_000_000


def _curve_steps(dims: int) -> list[int]:
    """The curve's turning table: for each state and corner, corner rank and next state.

    A state is the curve's entry corner and main direction in a cell.  Within a cell
    the curve visits the corners in Gray-code order, turned and mirrored by the state.
    Each entry holds ``rank + 2**dims * next_state``.
    """
    corners = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x >> by) | (x << (dims - by))) & (corners - 1)

    def gray(x: int) -> int:
        return x ^ (x >> 1)

    rank_of = {gray(i): i for i in range(corners)}
    steps = []
    for entry in range(corners):
        for direction in range(dims):
            for corner in range(corners):
                rank = rank_of[turn(corner ^ entry, direction + 1)]
                start = gray(2 * ((rank - 1) // 2)) if rank else 0
                odd = rank if rank % 2 else rank - 1
                ones = 0 if rank == 0 else (~odd & (odd + 1)).bit_length() - 1
                next_entry = entry ^ turn(start, dims - direction - 1)
                next_direction = (direction + ones % dims + 1) % dims
                steps.append(rank + corners * (next_entry * dims + next_direction))
    return steps


def hilbert_index(dimensions: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell given by whole numbers of ``bits`` bits."""
    dims = len(dimensions)
    corners = 1 << dims
    table = F.array(*map(F.lit, _curve_steps(dims)))
    digits = F.array(*[
        reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(x.cast("int"), level).bitwiseAND(1), i)
                                  for i, x in enumerate(dimensions)])
        for level in reversed(range(bits))])

    def follow(state: Column, digit: Column) -> Column:
        step = F.get(table, state["state"] * corners + digit)
        return F.struct((state["index"] * corners + step % corners).alias("index"),
                        F.floor(step / corners).cast("int").alias("state"))

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("state"))
    return F.aggregate(digits, start, follow, lambda state: state["index"])


def _name_limits(docs: DataFrame, column: str, parts: int) -> list[bytes]:
    """Names at which the column, in byte order, is cut into ``parts`` ranges of about equally many rows.

    Names are counted first.  They are then sorted over many tasks, each of which adds up its
    own range, so neither a very common name nor very many names meet in one task.
    """
    names = (docs.select(F.col(column).cast("string").cast("binary").alias("name")).where("name is not null")
                 .groupBy("name").agg(F.count("*").alias("n")))
    ordered = staged(names.repartitionByRange("name").withColumn("range", F.spark_partition_id()))
    upto = running_sum(ordered, [], F.col("range"), [F.col("name")], F.col("n"), "upto")
    total = ordered.select(F.sum("n")).scalar()
    level = F.floor((F.col("upto") - F.col("n")) * parts / total)
    return sorted(bytes(r["name"]) for r in upto.groupBy(level.alias("level")).agg(F.min("name").alias("name")).collect())


def _level(docs: DataFrame, column: str, parts: int) -> Column:
    """The range that a row's name falls into, from 0; a null is in the first one."""
    limits = _name_limits(docs, column, parts)[1:]
    name = F.col(column).cast("string").cast("binary")
    return sum((F.coalesce((name >= F.lit(limit)).cast("int"), F.lit(0)) for limit in limits), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Deal documents into ``shards`` runs of a Hilbert curve, of equal row counts.

    The dimensions are lang, source, text size and doc_id, each cut into ``2**bits``
    ranges that hold about equally many documents.  A null counts as the smallest
    value.  Documents in one cell stand in the order of a hash bucket and doc_id,
    so a cell that holds most of the table is sorted by many tasks.  Repeated rows
    each get a place of their own, and an empty table gives an empty result.
    Other columns are not read.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (place in the shard from 0) and ``cell`` (index on the curve).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[_level(docs, column, 1 << bits).alias(f"d{i}") for i, column in enumerate(["lang", "source"])],
        (F.octet_length(text) + 8).cast("double").alias("d2"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.0)).alias("d3"))
    numbers = ["d2", "d3"]
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = measured.agg(F.count("*").alias("n"),
                         *[F.percentile_approx(c, cuts, 1000).alias(c) for c in numbers]).first()
    total = found["n"]
    buckets = max(1, total // ROWS_PER_BUCKET)

    ranges = [F.col("d0"), F.col("d1"), *[
        sum((F.col(c) > limit).cast("int") for limit in sorted(set(found[c] or [0.0]))) for c in numbers]]
    placed = measured.select(
        "doc_id", "size", "text_crc32", hilbert_index(ranges, bits).alias("cell"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).alias("bucket"))

    per_bucket = placed.groupBy("cell", "bucket").count()
    per_cell = per_bucket.groupBy("cell").agg(F.sum("count").alias("in_cell"))
    earlier = (Window.unboundedPreceding, -1)
    cells = per_cell.select("cell", F.coalesce(
        F.sum("in_cell").over(Window.orderBy("cell").rowsBetween(*earlier)), F.lit(0)).alias("before_cell"))
    starts = per_bucket.join(cells, "cell").select("cell", "bucket", (F.col("before_cell") + F.coalesce(
        F.sum("count").over(Window.partitionBy("cell").orderBy("bucket").rowsBetween(*earlier)),
        F.lit(0))).alias("before"))

    turn = F.row_number().over(Window.partitionBy("cell", "bucket").orderBy("doc_id", "text_crc32"))
    place = F.col("before") + F.col("turn") - 1
    shard = F.floor(place * shards / max(1, total)).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return (placed.withColumn("turn", turn).join(starts, ["cell", "bucket"])
            .withColumn("place", place).withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("place") - first).cast("long").alias("slot"), "cell"))


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal ``documents`` into 24 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cell")

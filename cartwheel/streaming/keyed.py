"""A Parquet table kept current by key, updated one micro-batch at a time.

Rows are spread over partitions: by default ``buckets`` hash buckets of the
key, or a caller-chosen expression such as the date of a time-window key or
of a visit's first event, which keeps updates of recent keys inside recent
partitions.  Merging a batch rewrites only the partitions the batch touches:
their stored rows minus the keys in the batch, plus the batch rows.

Nothing is overwritten in place.  Each batch writes its partitions into a new
version folder, and a small manifest file then says which version of each
partition is current.  A stop before the manifest appears leaves the table as it
was, and the replayed batch starts from the same rows.  A partition that the
batch leaves empty drops out of the manifest.  Replaying a batch whose rows are
full current values (as streaming aggregations emit in update mode) gives the
same rows again, so the merge is idempotent.  Folders of versions that no
manifest names any more can be deleted while no job runs.

The cost of a batch is the size of the partitions it touches.  With hash
buckets a large batch touches all of them, which suits per-customer tables;
tables whose keys live briefly (visits, hours) are partitioned by time so a
batch rewrites only recent days.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from cartwheel.session import file_system
from cartwheel.streaming.runner import run_until_caught_up

BUCKET = "key_bucket"
VERSION = "version"
DEFAULT_BUCKETS = 64


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    fs, path = file_system(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def _manifest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the current manifest, and the version of each partition folder."""
    names = [n for n in _names(spark, f"{path}/manifests") if n.endswith(".json")]
    if not names:
        return 0, {}
    text = spark.read.text(f"{path}/manifests/{names[-1]}", wholetext=True).first()[0]
    return int(names[-1].removesuffix(".json")), json.loads(text)


def _publish(spark: SparkSession, path: str, number: int, current: dict[str, str]) -> None:
    """Make ``current`` the table's content, by giving a finished file its final name."""
    fs, draft = file_system(spark, f"{path}/manifests/{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(current, sort_keys=True).encode()))
    out.close()
    if not fs.rename(draft, file_system(spark, f"{path}/manifests/{number:012d}.json")[1]):
        raise RuntimeError(f"manifest {number} of {path} was written by another job")


def _read(spark: SparkSession, path: str, schema: StructType, current: dict[str, str]) -> DataFrame:
    """Rows of the given partitions; ``schema`` includes the partition column."""
    if not current:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/data/{VERSION}={version}/{name}" for name, version in current.items()]
    stored = StructType([*schema.fields, StructField(VERSION, StringType(), True)])
    return (spark.read.schema(stored).option("basePath", f"{path}/data").parquet(*folders)
            .select(*schema.fieldNames()))


def upsert_by_key(batch: DataFrame, path: str, keys: list[str],
                  buckets: int = DEFAULT_BUCKETS, partition: Column | None = None,
                  reach: Column | None = None, combine: list[Column] | None = None) -> None:
    """Replace the stored rows of every key present in ``batch`` (keys unique in the batch).

    ``partition`` places each row; it defaults to a hash bucket of the key.
    ``reach`` is an array of the partitions where an earlier version of the
    row may be stored (default: its own partition).  A partition computed
    from values that move in one direction, such as the day of a visit's
    first event, uses it to find and drop the version it replaces.

    With ``combine``, aggregates such as minima and maxima of the other columns, a row is
    merged with the stored row of its key instead of replacing it.  ``partition``
    must then depend on the key alone.
    """
    spark = batch.sparkSession
    part = partition if partition is not None else _bucket(keys, buckets)
    incoming = batch.withColumn(BUCKET, part)
    if reach is not None:
        incoming = incoming.withColumn("_reach", reach)
    incoming = incoming.persist()
    try:
        spread = F.explode("_reach") if reach is not None else F.col(BUCKET)
        touched = {f"{BUCKET}={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else r[0]}"
                   for r in incoming.select(spread.alias("p")).distinct().collect()}
        if not touched:
            return
        fresh = incoming.drop("_reach")
        number, current = _manifest(spark, path)
        stored = _read(spark, path, fresh.schema, {n: v for n, v in current.items() if n in touched})
        if combine is None:
            merged = stored.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        else:
            merged = stored.unionByName(fresh).groupBy(*keys, BUCKET).agg(*combine)
        version = uuid.uuid4().hex
        folder = f"{path}/data/{VERSION}={version}"
        merged.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(folder)
        written = {name: version for name in _names(spark, folder) if name.startswith(f"{BUCKET}=")}
        _publish(spark, path, number + 1, {n: v for n, v in current.items() if n not in touched} | written)
    finally:
        incoming.unpersist()


def read_keyed(spark: SparkSession, path: str, schema: StructType,
               partition_type: DataType = IntegerType()) -> DataFrame:
    """The current content of a keyed table, columns as in ``schema``; no rows before the first batch."""
    stored = StructType([*schema.fields, StructField(BUCKET, partition_type, True)])
    return _read(spark, path, stored, _manifest(spark, path)[1]).select(*schema.fieldNames())


def maintain_keyed(spark: SparkSession, updates: DataFrame, keys: list[str], table: str,
                   checkpoint: str, partition: Column | None = None,
                   reach: Column | None = None, summary: Callable[[DataFrame], DataFrame] | None = None,
                   combine: list[Column] | None = None) -> None:
    """Run a streaming aggregation in update mode and upsert its changed rows by key.

    Values that can be merged, such as minima and maxima, need no streaming state beside the
    table.  ``updates`` are then the plain rows, ``summary`` makes those of a batch into one
    row per key, and ``combine`` merges these with the stored ones (see :func:`upsert_by_key`).
    """
    def upsert(batch: DataFrame, _: int) -> None:
        upsert_by_key(summary(batch) if summary else batch, table, keys, partition=partition, reach=reach, combine=combine)

    run_until_caught_up(updates, checkpoint, upsert, output_mode="append" if summary else "update")

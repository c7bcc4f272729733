"""Packing documents into training sequences of a fixed number of tokens.

The packing is planned from the number of pieces of each length alone, so the plan
costs the same for a thousand documents and for a trillion:

1. Linear grouping.  Large lengths are put into groups of equally many pieces, and
   each counts as long as the longest of its group.
2. Configurations.  For these few sizes, a linear programme (column generation with
   a knapsack for new columns) finds how often to use which set of sizes in a
   sequence.
3. Substitution.  Real pieces take the places of their group's size.
4. Best fit.  Small pieces, and large ones left over from rounding the programme's
   solution down, go into the sequence with the least room that holds them.

The plan says for the r-th piece of each length where it stands.  The pieces look
their place up there, in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import text_slices
from cartwheel.sources.staging import staged
from cartwheel.llm.tokens import default_tokenizer, encoder, shared_tokenizer

SEQUENCE_TOKENS = 1024
SIZE_GROUPS = 64
LARGE_SHARES = (2, 3, 4)
# Up to so many tasks, their starting ranks (at most 16 KB each) are sent to every executor.
BROADCAST_TASKS = 4096


class Plan:
    """Where pieces stand: runs of equally long pieces in consecutive sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open(self, count: int) -> int:
        """Start ``count`` new sequences; the number of the first."""
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, first_sequence: int, count: int, offset: int) -> None:
        """One piece of ``length`` into each of ``count`` sequences, at ``offset``."""
        self.runs.append((length, int(self.placed[length]), first_sequence, offset))
        self.placed[length] += count

    def leave(self, room: int, first_sequence: int, count: int) -> None:
        """Note that ``count`` sequences have ``room`` tokens left."""
        if room and count:
            heappush(self.room[room], (first_sequence, count))


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Sets of sizes that fit into a sequence, and how often to use each (rounded down).

    Columns are added until none would save a thousandth of a sequence per use.
    """
    n = len(sizes)
    used = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(used)
    for _ in range(5 * n):
        amounts, value = inverse @ demand, inverse.sum(axis=0)
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + value, -1.0)
            k = int(gain.argmax())
            best[room], last[room] = (gain[k], k) if gain[k] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-3:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if last[room] >= 0:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
            else:
                room -= 1
        step = inverse @ column
        ratio = np.where(step > 1e-9, np.maximum(amounts, 0) / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used[:, out] = column
        inverse = np.linalg.inv(used)
    amounts = np.floor(np.maximum(inverse @ demand, 0) + 1e-9).astype(np.int64)
    return [(used[:, j].astype(np.int64), int(amounts[j])) for j in range(n) if amounts[j]]


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS,
                   groups: int = SIZE_GROUPS) -> Plan:
    """Plan the packing of ``counts[n]`` pieces of each length n up to ``capacity``.

    Rounding lengths up leaves gaps that only small pieces can fill.  How many
    lengths should count as large depends on how many small ones there are, so the
    plan is made for each of ``LARGE_SHARES`` and the one with fewest sequences is kept.
    """
    plans = (_plan(counts, capacity, groups, capacity // share) for share in LARGE_SHARES)
    return min(plans, key=lambda plan: plan.sequences)


def _plan(counts: np.ndarray, capacity: int, groups: int, small: int) -> Plan:
    """Group lengths above ``small``, fill their configurations, and best-fit the rest."""
    plan, left = Plan(capacity), counts.astype(np.int64).copy()
    if full := int(left[capacity]):
        plan.put(capacity, plan.open(full), full, 0)
        left[capacity] = 0

    large = [n for n in range(small + 1, capacity) if left[n]]
    members: list[list[list[int]]] = []
    share = max(1, -(-int(left[large].sum()) // groups)) if large else 1
    filled = share
    for n in large:
        if filled >= share:
            members.append([])
            filled = 0
        members[-1].append([n, int(left[n])])
        filled += int(left[n])
    if members:
        sizes = np.array([group[-1][0] for group in members])
        demand = np.array([sum(c for _, c in group) for group in members], float)
        for column, times in _configurations(sizes, demand, capacity):
            runs = [(plan.open(times), times, 0)]
            for k in np.repeat(np.arange(len(sizes)), column):
                after = []
                for first, count, offset in runs:
                    while count:
                        if not members[k]:
                            after.append((first, count, offset))
                            break
                        n, there = members[k][-1]
                        some = min(count, there)
                        plan.put(n, first, some, offset)
                        left[n] -= some
                        after.append((first, some, offset + n))
                        first, count = first + some, count - some
                        members[k][-1][1] -= some
                        if some == there:
                            members[k].pop()
                runs = after
            for first, count, offset in runs:
                plan.leave(capacity - offset, first, count)

    for n in range(capacity - 1, 0, -1):
        room = n
        while left[n]:
            while room < capacity and not plan.room[room]:
                room += 1
            each = room // n
            if room == capacity:
                count = max(1, int(left[n]) // each)
                first = plan.open(count)
            else:
                first, count = heappop(plan.room[room])
            each = min(each, int(left[n]))
            some = min(count, int(left[n]) // each)
            for i in range(each):
                plan.put(n, first, some, capacity - room + i * n)
            left[n] -= some * each
            plan.leave(room - each * n, first, some)
            if room < capacity:
                plan.leave(room, first + some, count - some)
            if each * n + n <= room:
                room = n
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, closed by ``end_id``, in pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut, and only their first piece may
    then be shorter.  ``task`` and ``turn`` number the pieces of equal length.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(definition.value), TaskContext.get().partitionId()
        turns = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in text_slices(batch):
                out = defaultdict(list)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(),
                                       encode.encode(rows.column("text"))):
                    ids = np.append(ids, np.int32(end_id)).astype("<u4")
                    stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        data = ids[start:stop].tobytes()
                        out["doc_id"].append(doc_id)
                        out["piece"].append(piece)
                        out["start"].append(start)
                        out["length"].append(stop - start)
                        out["turn"].append(int(turns[stop - start]))
                        out["ids_crc32"].append(zlib.crc32(data))
                        out["ids"].append(data)
                        turns[stop - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()),
                     pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                     pa.array([task] * len(out["turn"]), pa.int32()),
                     pa.array(out["turn"], pa.int64()), pa.array(out["ids_crc32"], pa.int64()),
                     pa.array(out["ids"], pa.binary())],
                    ["doc_id", "piece", "start", "length", "task", "turn", "ids_crc32", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, task int, turn long,"
                             " ids_crc32 long, ids binary"))


def _last_run(runs: Column, rank: Column, most: int) -> Column:
    """The place of the last of at most ``most`` runs that begins at or before ``rank``, by binary search."""
    def narrow(at: Column, step: Column) -> Column:
        further = F.get(runs, at + step)["rank"]
        return F.when(further <= rank, at + step).otherwise(at)

    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), narrow)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode all documents and pack them into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian 32-bit integers).  A null or empty text is a piece of the
    end id alone; repeated rows and rows without a doc_id are packed like any other.
    An empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity))
    per_task = pieces.groupBy("length", "task").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    runs = defaultdict(list)
    for length, *run in sorted(plan_sequences(counts, capacity).runs):
        runs[length].append(run)
    most = max(map(len, runs.values()), default=1)
    # One row for each length that occurs, so never more than ``capacity``.
    runs = F.broadcast(docs.sparkSession.createDataFrame(
        list(runs.items()), "length long, runs array<struct<rank: long, sequence: long, offset: long>>"))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = F.struct("length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    bases = (per_task.select("task", base.alias("base")).groupBy("task")
             .agg(F.map_from_entries(F.collect_list("base")).alias("bases")))
    if per_task.select("task").distinct().count() <= BROADCAST_TASKS:
        bases = F.broadcast(bases)
    return (pieces.join(bases, "task").join(runs, "length")
            .withColumn("rank", F.col("bases")[F.col("length")] + F.col("turn"))
            .withColumn("run", F.get("runs", _last_run(F.col("runs"), F.col("rank"), most)))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.sequence") + F.col("rank") - F.col("run.rank")).alias("sequence_id"),
                    F.col("run.offset").alias("offset"), "ids"))


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens; where each piece stands."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer()).drop("ids")

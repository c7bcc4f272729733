"""Structured Streaming jobs: ingest, running summaries and keyed upserts.

Every job reads its raw table as a file stream under the declared schema,
keeps its progress (and any aggregation state) in a checkpoint under the
shared folder, and writes through ``foreachBatch`` with writes that are
idempotent per batch, so a restarted query that replays its last batch
neither loses nor repeats rows.
"""

from cartwheel.streaming.keyed import read_keyed, upsert_by_key
from cartwheel.streaming.runner import run_until_caught_up

__all__ = ["read_keyed", "upsert_by_key", "run_until_caught_up"]

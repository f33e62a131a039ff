"""Structured Streaming forms of the ingest, trend, brute-force, rollup and
alert-lifecycle jobs.

Each job is a streaming query whose ``foreachBatch`` handler writes into the
tables of a :class:`~authlens.sources.store.TableStore`.  Every write is keyed
and idempotent — appended with the batch id and read as the latest entry per
key, or skipped when its key is already stored — so a micro-batch replayed
after a failure writes the same result again, and the query's checkpoint restores its offsets and
aggregation state: restarts neither lose nor double count input.
"""

"""Structured Streaming jobs over files arriving in a folder.

Every job keeps its progress in a checkpoint folder, so it can be stopped and started
again (or lose executors) without losing or repeating input. Jobs run with the
``availableNow`` trigger by default: each start processes what has arrived and stops,
which suits scheduled incremental runs; pass another trigger for a long-running query.
Large state is best kept in RocksDB
(``spark.sql.streaming.stateStore.providerClass``), which the session owner sets.
"""

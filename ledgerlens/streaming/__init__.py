"""Structured Streaming jobs: files arrive in a landing folder and results stay current.

Every job writes through ``foreachBatch`` into one folder per micro-batch
(``batch=<id>``), overwriting that folder.  Spark replays a batch after a
failure with the same id and the same input, so a replay rewrites the
same files instead of adding a second copy: together with the query's
checkpoint (offsets, commits and aggregation state) this gives
exactly-once results across stops and restarts.
"""

"""Structured Streaming jobs over arriving readings and documents.

Every job reads its table folder with a file-source stream and a declared
schema, keeps progress and operator state in a checkpoint folder under the
lake (one per job and source), and writes through ``foreachBatch`` into
per-batch folders that a replayed batch overwrites, so a restart never
duplicates or loses rows.
"""

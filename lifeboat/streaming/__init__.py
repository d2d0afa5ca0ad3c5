"""Structured Streaming jobs: landed manifests ingested and scored as they
arrive, and per-run metrics kept current while prediction rows stream in.

Every job checkpoints its progress (``checkpointLocation``) so a restart
resumes where the stopped run left off. Batch outputs are written per
micro-batch id with overwrite, so a batch replayed after a failure replaces
its own earlier partial output instead of adding to it.
"""

"""Checkpointed Structured Streaming jobs: change files, replicas, slot logs and ledger files."""

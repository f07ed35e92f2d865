"""Idempotent sinks: a batch that is replayed after a crash is written only once."""

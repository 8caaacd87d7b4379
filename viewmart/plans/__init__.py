"""Idempotent batch jobs that load, append to and publish from the stored star schema."""

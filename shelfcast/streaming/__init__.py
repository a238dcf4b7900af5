"""Structured Streaming jobs that ingest new files from an input folder and resume after a restart."""

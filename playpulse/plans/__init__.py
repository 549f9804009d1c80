"""Batch jobs that compose operators with sources and sinks."""

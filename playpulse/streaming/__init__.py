"""Structured Streaming jobs.

Every stream checkpoints to a folder of its own so a restart resumes exactly
where it stopped, and writes through the parquet file sink, whose commit log
makes each micro-batch land once. No job uses a watermark: an event of any
age is still counted for its own day.
"""

"""Structured Streaming jobs over the request and delivery logs.

Each job reads its table as a stream (files in arrival order, each row tagged
with its position in the table), keeps its state in Spark's state store or in
per-batch snapshots, and appends results to a file sink with a checkpoint, so a
stopped job resumes without losing or repeating output. A finite table is closed
with an end-of-input marker row that moves the event-time watermark past every
open window; an unbounded log never needs it.
"""

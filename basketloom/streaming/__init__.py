"""Structured Streaming jobs.

Every job takes a source, an output location and a checkpoint directory. It triggers a micro-batch
every ``interval`` until stopped; with ``interval=None`` it processes all available data and stops.
It then returns its output table. When restarted from the same checkpoint, it resumes without
losing or duplicating rows.

A *batch* in the results is a tumbling window over arrival time, not a Spark micro-batch, so
results do not depend on micro-batch boundaries.
"""

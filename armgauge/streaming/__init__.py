"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive weeks late and some clocks are off by years, so no job uses a watermark. Results
depend only on the input rows, not on arrival order or micro-batch boundaries. Every job resumes
from a checkpoint in its warehouse, and replaying a batch after a restart is idempotent.

The learners and the catalogue are assumed to be static for the lifetime of a checkpoint.
"""

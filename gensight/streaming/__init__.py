"""Structured Streaming jobs.

Streams read the landed tables as file streams (new part files are new input)
and keep their progress in a checkpoint folder of their own under ``out``.
Sinks are exactly-once file sinks, or ``foreachBatch`` upserts into keyed
tables whose merge-on-read resolution makes a replayed batch harmless.
"""

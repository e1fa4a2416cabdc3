"""Structured Streaming jobs.

Each job takes a stream and an output directory and returns unstarted writers to pass to
``writers.run``. Checkpoints are stored in the output directory, so a restarted job resumes.

Job state lives in Spark's state store. Each micro-batch looks up only its own keys and writes only
the rows that it changes. No job uses a watermark, so late data is never dropped.
"""

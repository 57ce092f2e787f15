"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Rows may arrive arbitrarily late and in any order, so no watermark could safely evict state
from Spark's state store. Each stream therefore keeps its state in tables on shared
storage: every micro-batch is aggregated and then merged into those tables by key.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. By default, a job
processes all available data and returns the table; pass a ``runner.Pace`` to keep it running.
"""

"""Structured Streaming jobs. Each stores its tables and checkpoint in ``output_dir``.

By default a job processes all available input and returns its output table; rerunning it with the
same ``output_dir`` resumes from the checkpoint. Set ``poll_seconds`` to run continuously, and
``files_per_batch`` to limit the micro-batch size.
"""

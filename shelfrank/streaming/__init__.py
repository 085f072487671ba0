"""Structured Streaming jobs that incrementally process Parquet files from an input directory.

Each job stores its checkpoint and result in ``output_dir``. By default it processes all available
files, stops and returns the stored result. The next run resumes from the checkpoint with
exactly-once semantics. Set ``every`` to a trigger interval, such as "1 minute", to keep it running.

No watermarks are used: late rows and rows with a null timestamp are always included.
"""

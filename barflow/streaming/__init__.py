"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir, pace)``.

By default a job processes all available files and returns its output table. With
``Pace(live=True)`` it keeps running until stopped. When restarted with the same
``output_dir``, it resumes where it left off.
"""

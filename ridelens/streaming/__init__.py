"""Structured Streaming jobs that incrementally update tables as files land.

The jobs take the same arguments as the batch jobs. By default each processes the available files and stops; with
``poll_seconds`` it keeps running. Restarting with the same ``output`` folder resumes from the checkpoint with
exactly-once semantics. Watermarks are not used because taps can arrive months late and must not be dropped.
"""

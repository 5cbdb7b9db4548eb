"""Structured Streaming jobs.

Each job is a class bound to an output folder. ``start`` takes a streaming DataFrame, usually from
``lagwright.sources.streams``, and ``read`` returns the output written so far. Late rows are never
dropped, and a job restarted with the same folder resumes from its checkpoint.
"""

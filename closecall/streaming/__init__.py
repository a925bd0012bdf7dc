"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint alongside its tables, so rerunning it with the same ``output_dir``
resumes where it stopped.
"""

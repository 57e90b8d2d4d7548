"""Streaming jobs that incrementally update stored tables from requests, votes and export files.

The ``keep_*`` and ``build_*_writer`` functions take a streaming DataFrame from any source and return writers that can
be started with any trigger. The ``stream_*`` jobs run them on a ``Feed`` until it is exhausted and return the
stored result. Request streams update the same ratings, vote log and classrooms as the batch jobs. Each job stores its
checkpoint and job-specific tables in a subdirectory named after it; a rerun resumes and processes only new rows.
"""

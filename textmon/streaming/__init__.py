"""Structured Streaming jobs.

Each job reads its input table as a file stream, stores its checkpoint and output tables under
``out_dir`` and returns the current result once all available input is processed. Calling it again
with the same ``out_dir`` resumes from the checkpoint.
"""

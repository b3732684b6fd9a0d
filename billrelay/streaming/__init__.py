"""Structured Streaming jobs that read Parquet files from a landing folder.

None of the jobs use a watermark, because late-arriving bills must never be dropped. Each job tracks its
progress in a checkpoint folder and resumes from it on restart.
"""

"""Streaming jobs that incrementally update stored tables as files arrive.

Data can arrive months late, so no job sets a watermark or drops late rows. Each job takes a landing folder (one
subfolder of Parquet files per table) and a store folder, processes all new files, and stops. Batch processing is
idempotent, so a job can be safely restarted after an interruption at any point.
"""

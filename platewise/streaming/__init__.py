"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job owns a directory with its checkpoint and its tables. Restarting on the same directory resumes
without losing or duplicating rows. No watermark is set, because late reviews must never be dropped.
"""

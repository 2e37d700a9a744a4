"""Structured Streaming jobs. Each reads a table as a file stream, keeps its progress in a
checkpoint folder, and writes its result table after every micro-batch through an idempotent
commit, so a query stopped and restarted on the same folders neither loses nor repeats input.
"""

"""Structured Streaming jobs that incrementally update tables as rows and files arrive.

Late data is never dropped, and results are independent of batch size, arrival order and restarts.
Each job takes a streaming DataFrame and a `StreamTarget`, and returns the running query.
"""

"""Streaming jobs that keep stored tables up to date as claim files arrive.

Claims can arrive years late and still change a result, so these streams use no watermarks. State
is kept small in other ways, and each sink applies micro-batches idempotently, which gives
exactly-once results when restarting from a checkpoint.
"""

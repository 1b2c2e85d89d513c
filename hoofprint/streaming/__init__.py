"""Structured Streaming jobs that incrementally update tables as files arrive.

Source data can arrive months late and be amended years later, so jobs never drop late rows and results do not
depend on batch boundaries. Only the `price_pairs` job has to evict state, and it quarantines late rows.
"""

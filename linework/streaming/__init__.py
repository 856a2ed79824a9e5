"""Streaming jobs that update their results incrementally as files arrive.

None of them uses a watermark: late data is always processed, so state is never evicted.
"""

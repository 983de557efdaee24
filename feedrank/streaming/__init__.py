"""Structured Streaming jobs that keep reaction state, counters, feeds and
activity counts current as feedback events arrive."""

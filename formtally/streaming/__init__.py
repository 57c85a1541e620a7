"""Structured Streaming jobs that update tables incrementally as forms and registry entries arrive.

Forms can arrive years late and must still be counted, so no job sets a watermark. Each job stores
its checkpoint next to its tables and writes micro-batches idempotently, so it can be stopped at any
point and restarted on the same folder without losing or duplicating rows.
"""

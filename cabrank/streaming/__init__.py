"""Structured Streaming versions of the loading, feature, scoring and search jobs.

No stream uses a watermark. State is persisted in tables that any later row can still update, so
late-arriving data is never dropped.
"""

"""Structured Streaming jobs that incrementally update warehouse tables.

Sales can arrive months late and must still be counted, so no stream uses a watermark or drops late
data. State therefore grows without bound; it is stored in RocksDB unless the session overrides it.
"""

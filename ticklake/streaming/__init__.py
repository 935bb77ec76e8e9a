"""Structured Streaming jobs: storage, windowed averages, latest prices, indicators, ingest and inspection."""

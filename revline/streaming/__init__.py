"""Streaming jobs: statement lines ingested and analysed as they are loaded."""

"""Incremental analyses over observation rows that arrive as a stream."""

"""Readers and writers: input tables, raw files, data providers, exports and stored tables."""

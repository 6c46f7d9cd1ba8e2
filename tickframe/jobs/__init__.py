"""Batch entry points that load, analyse, export and publish."""

"""Declared source schemas, raw table access, CSV reading and CSV profiling."""

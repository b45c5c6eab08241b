"""Scans and sinks: stored tables, the upload topic, event and chart files, the search index."""

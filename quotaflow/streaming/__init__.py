"""Structured Streaming versions of the reports that follow uploads as they land."""

"""Readers and writers of the stored tables and their file exports."""

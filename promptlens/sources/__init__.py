"""Readers and writers for prompt-log tables and CSV exports."""

"""Readers and writers for click logs, feature tables and score files."""

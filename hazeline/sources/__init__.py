"""Readers and writers for topics, lakes, history files and plain tables."""

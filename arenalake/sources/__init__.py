"""Readers and writers for landing files, the topic, persisted tables and scratch storage."""

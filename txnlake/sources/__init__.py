"""Readers and writers: batch tables, message streams and sinks."""

"""Readers and writers: tables, message streams, saved responses, sinks."""

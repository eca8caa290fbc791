"""Readers and writers: tables, transaction messages, settlement lines and files, sinks."""

"""Readers and writers: input tables, dump framing and saved text formats."""

"""Readers and writers: the document store, its change feed, lookups, sinks."""

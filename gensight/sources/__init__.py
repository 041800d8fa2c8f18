"""Readers and writers: landed tables, the broker feed, keyed tables, topics, marks."""

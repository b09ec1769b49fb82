"""Readers and writers: archives, topics and the stored count tables."""

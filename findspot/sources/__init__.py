"""Readers and writers for text files, JSON batches, stored tables and scratch space."""

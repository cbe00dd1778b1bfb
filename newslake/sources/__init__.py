"""Readers and writers: input tables, JSON landing files, search responses."""

"""Readers and writers: delivered CSV lines, text files, snapshots and sinks."""

"""Readers and writers: extracts, versioned snapshots, the review stage, replication."""

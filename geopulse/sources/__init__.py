"""Readers and writers: stored tables, capture lines, versioned outputs."""

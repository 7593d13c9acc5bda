"""Table-level operators over log tables."""

"""Migration logic that transforms export rows into the 14 target tables."""

"""Structured Streaming versions of the jobs, for continuously arriving sheets and follow-up lines."""

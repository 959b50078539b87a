"""Readers for exports and targets, and writers that publish output to files or a database."""

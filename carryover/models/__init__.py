"""Small models trained on the export itself.

Each is fitted with Spark counts or sums and has no random initialisation, so results are deterministic.
"""

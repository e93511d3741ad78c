"""Evaluation and training using the sentences selected by external summarizers."""

"""Abstractive summarization with a user-supplied text-to-text model."""

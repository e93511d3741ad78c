"""Latent semantic analysis at the document and collection level."""

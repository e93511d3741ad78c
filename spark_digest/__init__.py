"""Extractive summaries, keywords and latent concepts for large text collections, on Spark."""

from spark_digest.model import IdfModel, Lexicon, TextSettings
from spark_digest.operators.scoring import score_documents
from spark_digest.operators.summaries import digest, summarize
from spark_digest.operators.training import TrainingOptions, fit_model
from spark_digest.sources.model_store import load_model, save_model

__all__ = [
    "IdfModel",
    "Lexicon",
    "TextSettings",
    "TrainingOptions",
    "digest",
    "fit_model",
    "load_model",
    "save_model",
    "score_documents",
    "summarize",
]

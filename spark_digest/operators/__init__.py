"""DataFrame operators that turn raw text into models, summaries and keywords."""

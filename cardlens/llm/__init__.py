"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and tokenization."""

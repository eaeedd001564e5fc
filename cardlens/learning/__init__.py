"""Machine learning models trained on the datasets and used to score every row."""

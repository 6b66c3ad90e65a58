"""Machine learning models. Supervised models are evaluated on held-out data, and all results are reproducible."""

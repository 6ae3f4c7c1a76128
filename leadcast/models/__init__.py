"""Training, persistence, scoring, evaluation and explainability for the conversion classifier."""

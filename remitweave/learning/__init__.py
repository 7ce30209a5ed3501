"""Models trained on auditor labels and reviewer decisions. Predictions are advisory only."""

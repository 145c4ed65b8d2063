"""MLlib models trained on historical data. Each model is saved, then reloaded for scoring."""

"""Models trained on the stored data, using Spark ML estimators where available."""

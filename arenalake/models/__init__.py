"""Rating and prediction models trained on Silver-layer data."""

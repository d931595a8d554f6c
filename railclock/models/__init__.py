"""Models trained on historical runs: forecasting, station clustering, anomaly detection and track paths."""

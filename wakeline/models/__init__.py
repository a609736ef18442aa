"""Models trained on vessel tracks: classification, forecasting, clustering and anomaly scoring."""

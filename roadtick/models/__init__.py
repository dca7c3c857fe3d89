"""Models trained on traffic data: calibration, forecasting, clustering and anomaly detection."""

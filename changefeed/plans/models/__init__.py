"""Models trained on valid events: bot detection, forecasting, daily activity clustering and anomaly detection."""

"""Machine learning on warehouse data: clustering, risk scoring and forecasting."""

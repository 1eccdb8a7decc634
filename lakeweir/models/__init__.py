"""Model-based checks: tag suggestion, volume forecasting, imputation, file anomaly detection and name matching."""

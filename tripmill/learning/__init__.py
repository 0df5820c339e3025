"""Trip data models: tariff estimation, prediction, forecasting, clustering and causal inference."""

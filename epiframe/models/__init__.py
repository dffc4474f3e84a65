"""Statistical models: regression, clustering, forecasting and counterfactual estimation."""

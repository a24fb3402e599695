"""Models trained on the silver layer: risk scoring, expected amounts, demand forecasting and record linkage."""

"""Seasonal demand forecasting. Models are fitted by aggregation, stored as tables and scored with a join."""

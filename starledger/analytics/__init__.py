"""Analyses beyond the metric model: sales, customers, sketches and predictions."""

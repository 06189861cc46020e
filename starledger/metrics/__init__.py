"""The semantic layer: a model of metrics and dimensions, and queries against it."""

"""User behaviour models, using Spark aggregations for features and MLlib for training."""

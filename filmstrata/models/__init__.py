"""Statistical and ML models. All passes over the data run in Spark and return model parameters."""

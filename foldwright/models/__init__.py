"""Machine learning models built on Spark ML estimators."""

"""Statistical models of households, fitted with Spark ML or from distributed aggregates."""

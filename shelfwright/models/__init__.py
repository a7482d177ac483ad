"""Machine learning models. Features are built in Spark, and model size does not grow with the assortment."""

"""Small Spark ML models over the order history. Features, training and scoring are distributed."""

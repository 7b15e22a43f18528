"""Model preparation, sampling, neighbour search, models, tuning and evaluation."""

"""DataFrame operators of the standardisation pipeline."""

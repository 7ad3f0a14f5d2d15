"""DataFrame-to-DataFrame operators of the trip and weather pipeline."""

"""Models that are fitted to the ratings: biases, latent factors, clusters and weights."""

"""Machine learning jobs. Each returns its predictions and the data needed to evaluate them."""

"""DataFrame operators over ratings, catalogue, factors, forms and requests."""

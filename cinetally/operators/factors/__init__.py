"""Matrix factorization: the dot product of user and item factors predicts a rating."""

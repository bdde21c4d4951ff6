"""DataFrame operators: cleaning, encoding, ranking, AUC, splits, fits, reductions."""

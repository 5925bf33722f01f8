"""Model with two tree ensembles that distinguish each quarter's best one-year returns from its worst."""

"""Models that segment titles and impute values still missing after cleaning and the gold join."""

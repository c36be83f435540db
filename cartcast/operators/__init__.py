"""DataFrame-to-DataFrame operators: snapshots, features, analyses, locations, datasets, models."""

"""Dataset-wide analyses: timing, locations, taxa and fitted models."""

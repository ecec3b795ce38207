"""Models that impute values the extractor missed. Each is trained, saved, loaded and applied."""

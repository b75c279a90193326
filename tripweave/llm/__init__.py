"""Training-data operators: language, quality, duplicates, secrets, mixing, tokens and search."""

"""Security checks for data and models. Scores are in [0, 1], and higher is safer."""

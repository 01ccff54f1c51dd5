"""Statistical and machine learning models of sector history."""

# Minimum weeks of history needed to estimate a sector's variability, trend or shape.
MIN_WEEKS = 8

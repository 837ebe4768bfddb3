"""Column-level building blocks: measures, rounding, text cleaning, ranking."""

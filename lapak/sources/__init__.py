"""Reading the raw export files and the stored tables."""

"""Models whose parameters are fitted to the ratings."""

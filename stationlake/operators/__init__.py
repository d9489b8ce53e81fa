"""DataFrame operators: manifest, line parsing, summaries, checks and comparisons."""

"""DataFrame operators: cleaning, grid reshaping, lookup joins, change-feed merging, sketches."""

"""Query plan helpers that avoid recomputation and mitigate data skew."""

"""Plain text analysis: line search and word counts."""

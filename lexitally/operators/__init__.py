"""DataFrame operators: tokens, counts, target counts, de-duplication,
corrections, sketches, quality checks and a naive Bayes classifier."""

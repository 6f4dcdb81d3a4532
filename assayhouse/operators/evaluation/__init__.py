"""Answer generation and the four answer-quality metrics."""

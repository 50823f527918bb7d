"""Match quality evaluation against ground truth labels, and trainable matching models."""

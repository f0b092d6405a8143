"""Column expressions for text, numbers, timestamps, JSON, labels, signatures and feature vectors."""

"""Operators that prepare text for training language models, and their jobs over a folder of tables."""

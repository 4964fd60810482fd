"""Operators that turn a document crawl into training data for language models."""

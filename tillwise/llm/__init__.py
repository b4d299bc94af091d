"""Operators for preparing language-model training corpora, and jobs over a documents table."""

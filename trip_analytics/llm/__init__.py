"""Operators that prepare text for language-model training: clean, de-duplicate, format, tokenise, score."""

"""Operators that prepare text and vectors for training language models. See README.md in this folder."""

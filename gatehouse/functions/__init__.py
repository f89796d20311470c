"""Scalar column expressions and row numbering."""

"""Column expressions shared by the operators: key normalization and display formats."""
from casewatch.functions.keys import WHITESPACE, normalize_key, normalize_label

__all__ = ["WHITESPACE", "normalize_key", "normalize_label"]

"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction, mixing and packing.

Each module provides one DataFrame-to-DataFrame operator; `queries` applies them to a data folder.
Every operator processes full texts of any length, and its docstring describes how it handles edge cases.
Nothing else in the library depends on this package.
"""

"""Domain-agnostic DataFrame transformations.

Each takes a DataFrame as its first argument and returns one, so they chain with ``DataFrame.transform``. Only null
is treated as missing; apply ``cleaning.normalise_missing`` first to convert NaN and empty strings to null.
"""

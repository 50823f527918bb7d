"""Column expressions: text, dates, identifiers, similarity, ages and rates.

All use built-in Spark expressions, except for two features that Spark lacks, which are implemented as Arrow UDFs:
Unicode normalization and the longest common subsequence.
"""

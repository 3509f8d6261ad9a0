"""Column expressions: validation rules, bands, date parts and null-safe comparisons.

Expressions used by every load are written as SQL strings. The JVM parses each string in one Py4J call, whereas
each `Column` operator takes about a dozen calls, which adds up to seconds per streaming micro-batch.
"""

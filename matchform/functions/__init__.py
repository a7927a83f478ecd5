"""Column expressions: numeric, time, text and JSON helpers.

All helpers build built-in Spark expressions, so they run inside whole-stage
code generation without Python on the executors.
"""

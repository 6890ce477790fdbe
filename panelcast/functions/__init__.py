"""Column expressions: text cleaning, date parsing, numeric guards and label rules.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation on the executors.
"""

"""Column -> Column expressions: cleaning, labels, wording signals and link parsing.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

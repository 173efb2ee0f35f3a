"""Column expressions and small DataFrame helpers shared by the operators.

Everything here builds Spark ``Column`` expressions or composes built-in
DataFrame operations, so it runs inside whole-stage code generation.
"""

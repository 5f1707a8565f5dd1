"""Column expressions that use only Spark built-ins and behave the same with ANSI mode on or off.

Expressions used by most jobs take column names and are written as SQL strings. Spark parses a SQL
string in one call, whereas each Python Column operator would add a few milliseconds to every query
plan and micro-batch.
"""

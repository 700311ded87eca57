"""SQL expression builders based on Spark's built-in functions.

They take and return SQL strings rather than `Column` objects: a detail record has hundreds of
fields, and parsing one string is much faster than building an expression call by call.
"""

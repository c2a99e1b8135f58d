"""Column expressions that use only built-in functions and are independent of the session time zone and ANSI mode.

Arguments of type ``str`` accept a column name or any SQL expression. The most widely used helpers are
written in SQL, which needs a single JVM call where the Column API would need hundreds.
"""

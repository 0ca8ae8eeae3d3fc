"""Column expressions and reporting periods. All expressions are built-in Spark SQL; there are no UDFs."""

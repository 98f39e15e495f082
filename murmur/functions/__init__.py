"""Column expressions. Everything here compiles to built-in Spark SQL."""

"""Column expressions for parsing spreadsheet text. All use built-in Spark functions and run in the JVM."""

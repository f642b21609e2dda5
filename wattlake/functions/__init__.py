"""Column functions that take and return ``Column`` expressions, evaluated in the JVM."""

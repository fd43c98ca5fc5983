"""Column -> Column helpers; every one compiles to a JVM expression."""

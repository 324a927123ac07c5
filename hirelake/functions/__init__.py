"""Column expressions for parsing dirty text and computing exact metrics. All are JVM-native and tolerate bad input."""

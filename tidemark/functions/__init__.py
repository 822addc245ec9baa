"""Column expressions shared by the plans. Everything here builds JVM-side expressions."""

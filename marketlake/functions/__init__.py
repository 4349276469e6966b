"""Column expressions used across the operators (all JVM-side, codegen friendly)."""

"""Column expressions, strict JSON helpers and plan hints shared by the operators."""

"""Column functions: masking, labels, epoch conversions and JSON helpers,
written as built-in expressions or SQL functions so they stay inside
whole-stage code generation."""

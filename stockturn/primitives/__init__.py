"""Domain-agnostic DataFrame primitives that stay parallel under key skew."""

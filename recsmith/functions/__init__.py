"""Column-expression helpers: literal splitting, number checks, hashing, dates, arrays."""

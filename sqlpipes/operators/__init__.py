"""Table operators built from DataFrame expressions."""

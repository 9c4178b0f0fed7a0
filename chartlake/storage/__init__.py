"""Storage layer: schema-validated tables, the lake layout and shared scratch space."""

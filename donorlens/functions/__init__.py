"""Column-level building blocks: pure expressions that stay inside codegen."""

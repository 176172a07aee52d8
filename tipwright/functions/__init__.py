"""Column expressions.  Each function takes and returns `Column`s, so they run
inside whole-stage code generation and compose into any DataFrame job."""

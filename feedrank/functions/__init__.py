"""Column expressions shared by the jobs; all are built-in Spark SQL
expressions that stay inside whole-stage code generation, except the two
Arrow-batched helpers in ``text`` (name folding and non-UTF-8 decoding)."""

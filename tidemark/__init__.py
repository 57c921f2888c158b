"""tidemark: Spark jobs that turn raw daily drops into validated, de-duplicated tables and a type-2 history."""

"""Column expressions: the building blocks of every cleaning rule."""

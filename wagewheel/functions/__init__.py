"""Spark SQL expression builders. They take and return SQL strings, so evaluation stays in codegen."""

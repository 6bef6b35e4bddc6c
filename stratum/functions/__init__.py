"""Column expressions built only from Spark's JVM-side functions (codegen-friendly, no Python per row)."""

from stratum.functions.scalar import category_code, lenient_int, text_before

__all__ = ["category_code", "lenient_int", "text_before"]

"""Column expressions built from Spark built-ins, so they stay inside whole-stage codegen."""

from wardstat.functions.numbers import float32_text, strict_integer
from wardstat.functions.text import composite_label, pair_label, split_field

__all__ = ["float32_text", "strict_integer", "composite_label", "pair_label", "split_field"]

"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from mundart.functions.text import (
    attribute_value,
    first_non_empty,
    format_duration,
    ordered_join,
    strip_ws,
    vertical_field,
    xml_attr,
    xml_text,
)

__all__ = [
    "attribute_value", "first_non_empty", "format_duration", "ordered_join", "strip_ws", "vertical_field",
    "xml_attr", "xml_text",
]

"""Column expressions shared by the jobs (all built-in, evaluated in the JVM)."""

from eventflow.functions.text import (EDGE_WHITESPACE, format_pair, join_fields, payload_is_utf8,
                                      payload_text, payload_text_lenient, py_str_literal,
                                      strip_edges, strip_trailing)

__all__ = ["EDGE_WHITESPACE", "format_pair", "join_fields", "payload_is_utf8", "payload_text",
           "payload_text_lenient", "py_str_literal", "strip_edges", "strip_trailing"]

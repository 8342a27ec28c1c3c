"""Readers, line parsers and sinks."""
from meridian.sources.edges import parse_edge_lines

__all__ = [
    "parse_edge_lines",
]

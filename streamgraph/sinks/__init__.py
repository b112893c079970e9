"""Sinks: text folders, JSON lines, topics (Kafka or Parquet folders) and the console."""

from streamgraph.sinks.files import (
    save_json_lines,
    save_text_lines,
    save_text_pairs,
    write_quarantine,
)

__all__ = [
    "save_json_lines",
    "save_text_lines",
    "save_text_pairs",
    "write_quarantine",
]

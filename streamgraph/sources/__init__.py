"""Sources: Parquet tables, topic records (batch and stream) and text files."""

from streamgraph.sources.tables import (
    LINE_SCHEMA,
    NUMBERED_LINE_SCHEMA,
    PERSON_SCHEMA,
    RECORD_ID,
    RECORD_SCHEMA,
    RELATION_SCHEMA,
    read_table,
    table_path,
)
from streamgraph.sources.text import read_lines, read_numbered_lines
from streamgraph.sources.topics import (
    FileTopic,
    KafkaTopic,
    read_offset_range,
    read_records,
    stream_records,
)

__all__ = [
    "FileTopic",
    "KafkaTopic",
    "LINE_SCHEMA",
    "NUMBERED_LINE_SCHEMA",
    "PERSON_SCHEMA",
    "RECORD_ID",
    "RECORD_SCHEMA",
    "RELATION_SCHEMA",
    "read_lines",
    "read_numbered_lines",
    "read_offset_range",
    "read_records",
    "read_table",
    "stream_records",
    "table_path",
]

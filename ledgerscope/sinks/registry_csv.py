"""The flat scam registry as headerless nine-field CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Quote-aware CSV that keeps text exactly: quotes are doubled, fields holding
# commas, quotes or line breaks are quoted, padding is kept and empty text is
# written as "".  Every flat registry field holds text (absent ones are empty),
# so the reader maps no field to NULL: its null marker is a character that
# never occurs in the registry.
NO_NULL_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NO_NULL_MARKER, "multiLine": "true", "mode": "PERMISSIVE"}

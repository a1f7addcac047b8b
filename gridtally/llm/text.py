"""Column expressions for processing text and HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content that is not rendered: comments, scripts and styles.
HIDDEN_HTML = (
    r"(?is)<(?:!--.*?(?:-->|$)|script\b.*?(?:</script>|$)|style\b.*?(?:</style>|$))"
)
# Tags that produce a line break.
BLOCK_TAG = (
    r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p"
    r"|pre|section|table|td|th|title|tr|ul)\b[^<>]*>"
)
OTHER_TAG = r"<[/!]?[A-Za-z][^<>]*>"
# HTML entities to decode. The ampersand must come last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    # For pure ASCII text, lower() gives the same result as translate() and is much faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text of an HTML page, with one line per non-blank block."""
    text = F.regexp_replace(html, HIDDEN_HTML, "")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), OTHER_TAG, "")

    def decode_and_trim(line: Column) -> Column:
        decoded = line
        for entity, character in ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return F.trim(F.when(line.contains("&"), decoded).otherwise(line))

    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), decode_and_trim), ""), "\n"
    )

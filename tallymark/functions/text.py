"""Column expressions for decoding bytes and splitting text into lines and words.

Text is not trimmed, lowercased or normalized unless a function documents it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    rtrim,
    sha2,
    split,
    substring,
    unhex,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def utf8_text(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD and preserving nulls."""
    return make_valid_utf8(_to_column(raw).cast("string"))


def is_malformed(raw: Column | str) -> Column:
    """Return whether the bytes are invalid UTF-8. Null is treated as valid."""
    return ~coalesce(is_valid_utf8(_to_column(raw).cast("string")), lit(True))


def byte_size(value: Column | str) -> Column:
    """Return the byte length of a binary or string value, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split file content into lines, matching Spark's text reader.

    One leading BOM (U+FEFF) is stripped. Lines end with CRLF, LF or CR. Blank lines are preserved,
    the final line terminator is optional, and an empty file has no lines.
    """
    text = _to_column(text)
    bom_bytes = when(text.startswith(BYTE_ORDER_MARK), 3).otherwise(0)
    trailing_eol_bytes = (
        when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    n_bytes = octet_length(text) - bom_bytes
    body = substring(
        text.cast("binary"), bom_bytes + 1, n_bytes - trailing_eol_bytes
    ).cast("string")
    # Normalize line endings: splitting on a single literal character is twice as fast as a regex.
    for line_ending in ("\r\n", "\r"):
        body = replace(body, lit(line_ending), lit("\n"))
    return when(n_bytes > 0, split(body, "\n")).otherwise(_empty_string_array())


def split_words(text: Column | str) -> Column:
    """Split on spaces (U+0020) and drop trailing empty strings, like Java's `String.split`.

    Leading and consecutive spaces yield empty words, and an empty string yields one empty word.
    Null or a string containing only spaces yields an empty array.
    """
    text = _to_column(text)
    return when(_has_words(text), split(rtrim(text), " ")).otherwise(
        _empty_string_array()
    )


def split_raw_words(raw: Column | str) -> Column:
    """Return the same result as `split_words(utf8_text(raw))`, validating UTF-8 only once."""
    raw_text = _to_column(raw).cast("string")
    words = split(utf8_text(rtrim(raw_text)), " ")
    return when(_has_words(raw_text), words).otherwise(_empty_string_array())


def word_total(value: Column | str) -> Column:
    """Return the `split_words` word count of a string or binary value without splitting it."""
    text = _to_column(value).cast("string")
    n_spaces = octet_length(rtrim(text)) - octet_length(replace(text, lit(" ")))
    return when(_has_words(text), n_spaces + 1).otherwise(0)


def _has_words(text: Column) -> Column:
    return (text == "") | (rtrim(text) != "")


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def split_nonempty_words(text: Column | str) -> Column:
    """Split on spaces (U+0020) and drop empty strings, so extra spaces are ignored."""
    return array_remove(split(text, " "), "")


def concat_texts(texts: Column | str) -> Column:
    """Concatenate array elements in order with no separator, rendering null elements as "null"."""
    return array_join(texts, "", "null")


def fingerprint(*columns: Column) -> Column:
    """Hash a tuple of byte strings with SHA-256, truncated to 128 bits.

    Each value is length-prefixed, so the hash input preserves field boundaries and distinguishes
    null from empty values.
    """
    hash_inputs = []
    for column in columns:
        length = coalesce(octet_length(column), lit(-1))
        hash_inputs.append(concat(length.cast("string"), lit(":")).cast("binary"))
        hash_inputs.append(coalesce(column.cast("binary"), lit(b"")))
    return unhex(substring(sha2(concat(*hash_inputs), 256), 1, 32))

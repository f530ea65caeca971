"""DuckDB SQL fragments shared across job queries."""

from tallymark.plans import DEFAULT_TIMESTAMP

DEFAULT_TIMESTAMP_LITERAL = f"TIMESTAMPTZ '{DEFAULT_TIMESTAMP.isoformat()}'"

# Match the longest prefix of a well-formed UTF-8 sequence in hex-encoded bytes, or else one byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{{0,2}}"
    "|.."
)


def decode_utf8_sql(blob: str) -> str:
    """Return SQL that decodes `blob` as UTF-8, replacing each malformed sequence with U+FFFD."""
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE}'),
        lambda s: coalesce(try(decode(unhex(s))), chr(65533))), ''))"""


def split_words_sql(text: str) -> str:
    """Return SQL that right-trims `text` and splits it on spaces, keeping empty tokens."""
    return f"""CASE WHEN {text} = '' OR rtrim({text}, ' ') <> ''
        THEN string_split(rtrim({text}, ' '), ' ') ELSE [] END"""


def floor_timestamp_sql(timestamp: str, seconds: int) -> str:
    """Return SQL that floors `timestamp` to a multiple of `seconds`."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {timestamp})"


FILE_LINES_CTE = r"""file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (
        SELECT file_id,
            string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS pieces,
            CASE WHEN pieces[-1] = '' THEN pieces[:len(pieces) - 1] ELSE pieces END AS lines
        FROM text_files))"""

RECORDS_CTE = f"""records AS (
    SELECT *, {split_words_sql("value_text")} AS words
    FROM (
        SELECT *, {floor_timestamp_sql("arrived_at", 5)} AS batch_start,
            {floor_timestamp_sql("arrived_at", 60)} AS minute_start,
            coalesce(octet_length(record_key), 0) AS key_size,
            coalesce(octet_length(record_value), 0) AS value_size,
            {decode_utf8_sql("record_key")} AS key_text, {decode_utf8_sql("record_value")} AS value_text
        FROM topic_records))"""

RECORD_WORDS_CTE = f"""{RECORDS_CTE},
record_words AS (
    SELECT topic, partition_id, record_offset, created_at, arrived_at, batch_start, minute_start,
        unnest(words) AS word
    FROM records)"""

SOCKET_WORDS_CTE = f"""socket_words AS (
    SELECT line_id, arrived_at, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT *, {split_words_sql("line_text")} AS words FROM socket_lines))"""

STORED_OFFSETS_CTE = """parsed AS (
    SELECT topic, partition_id, CASE WHEN regexp_full_match(offset_text, '[+-]?[0-9]+')
        THEN try_cast(offset_text AS BIGINT) END AS number
    FROM stored_offsets),
stored AS (
    SELECT topic, partition_id, max(number) AS stored_offset
    FROM parsed WHERE number IS NOT NULL GROUP BY ALL)"""

RANGES_CTE = "ranges AS (SELECT DISTINCT * FROM consumed_ranges)"

WRITES_CTE = (
    "writes AS (SELECT DISTINCT * FROM consumed_ranges WHERE stored_at IS NOT NULL)"
)

WRITE_ORDER_WINDOW = (
    "PARTITION BY topic, partition_id ORDER BY stored_at, run_id, batch_at"
)

ORDER_BY_LATEST_WRITE = "ORDER BY stored_at DESC, run_id DESC, batch_at DESC"

GROUP_RANGES_CTE = """group_ranges AS (
    SELECT DISTINCT c.*, group_name
    FROM consumed_ranges c JOIN job_runs USING (run_id) WHERE group_name IS NOT NULL)"""

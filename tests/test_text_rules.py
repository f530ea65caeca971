"""Tests for decoding, line and word splitting, and offset parsing against the JVM and Python."""

from itertools import product

from pyspark.sql.functions import col

from tallymark.functions import text
from tallymark.functions.clock import floor_time, utc_date, utc_hour
from tallymark.functions.offsets import parse_offset
from tallymark.operators.lines import file_lines
from tallymark.sources.text import read_files, read_lines
from tests.odd_tables import INVALID_OFFSETS, make_timestamp
from tests.support import collect_dicts, collect_sorted_tuples


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["out"] for row in collect_dicts(df.select(function("value").alias("out")))
    ]


def generate_all_strings(alphabet, max_length: int) -> list[str]:
    return [
        "".join(symbols)
        for size in range(max_length + 1)
        for symbols in product(alphabet, repeat=size)
    ]


def test_split_words_matches_jvm_split(spark):
    texts = generate_all_strings([" ", "a", "\t", "\r\n", "\N{IDEOGRAPHIC SPACE}"], 4)
    space_pattern = spark._jvm.java.util.regex.Pattern.compile(" ")
    assert apply_column_function(spark, text.split_words, texts) == [
        list(space_pattern.split(t)) for t in texts
    ]


def test_raw_bytes_are_split_and_counted_like_decoded_text(spark):
    # Synthetic byte strings with truncated UTF-8 sequences followed by spaces.
    fragments = [b" ", b"a", b"\xe2", b"\xf0\x9f", "é".encode()]
    raw = [
        None,
        *(
            b"".join(parts)
            for size in range(5)
            for parts in product(fragments, repeat=size)
        ),
    ]
    words = apply_column_function(
        spark, lambda value: text.split_words(text.utf8_text(value)), raw, "binary"
    )
    assert apply_column_function(spark, text.split_raw_words, raw, "binary") == words
    assert apply_column_function(spark, text.word_total, raw, "binary") == list(
        map(len, words)
    )


def test_split_words_returns_empty_array_for_null(spark):
    assert apply_column_function(spark, text.split_words, [None]) == [[]]


def test_line_splitting_matches_text_reader(spark, tmp_path):
    for index, content in enumerate(generate_all_strings(["a", "\n", "\r"], 3)):
        (tmp_path / f"plain-{index}.txt").write_bytes(content.encode())
        (tmp_path / f"marked-{index}.txt").write_bytes(
            (text.BYTE_ORDER_MARK + content).encode()
        )
    lines_df = file_lines(read_files(spark, str(tmp_path))).select("line_text")
    assert collect_sorted_tuples(lines_df) == collect_sorted_tuples(
        read_lines(spark, str(tmp_path))
    )


def test_very_long_lines_are_not_truncated(spark):
    line = "wörd😀 " * 300_000
    assert apply_column_function(spark, text.split_lines, [f"{line}\r\n{line}"]) == [
        [line, line]
    ]


def test_malformed_bytes_are_replaced_as_unicode_recommends(spark):
    # Synthetic byte strings covering every class of lead and continuation byte.
    raw = [
        bytes(sequence)
        for sequence in product(b"a\x80\xa0\xc0\xc2\xe0\xed\xf0\xf4\xff", repeat=3)
    ]
    decoded = [value.decode(errors="replace") for value in raw]
    assert apply_column_function(spark, text.utf8_text, raw, "binary") == decoded
    assert apply_column_function(spark, text.is_malformed, raw, "binary") == [
        decoded_text.encode() != raw_bytes
        for raw_bytes, decoded_text in zip(raw, decoded, strict=True)
    ]


def test_fingerprint_distinguishes_null_from_empty_and_preserves_field_boundaries(
    spark,
):
    pairs = list(product([None, b"", b"a", b"aa", b"1:a", b"-1:"], repeat=2))
    df = spark.createDataFrame(pairs, "left binary, right binary")
    digests = df.select(text.fingerprint(col("left"), col("right")))
    assert digests.distinct().count() == len(pairs)


def test_only_plain_64_bit_integers_parse_as_offsets(spark):
    valid_offsets = [
        "0",
        "-0",
        "+7",
        "-1",
        "0" * 40 + "12",
        str(2**63 - 1),
        str(-(2**63)),
    ]
    expected = [int(value) for value in valid_offsets] + [None] * len(INVALID_OFFSETS)
    assert (
        apply_column_function(spark, parse_offset, valid_offsets + INVALID_OFFSETS)
        == expected
    )


def test_timestamps_are_rounded_down_in_utc(spark):
    times = [
        make_timestamp(0, -1),
        make_timestamp(0),
        make_timestamp(0, -1).replace(year=1969),
    ]
    floored = apply_column_function(
        spark, lambda time: floor_time(time, 5), times, "timestamp"
    )
    assert floored == [
        make_timestamp(-5),
        make_timestamp(0),
        make_timestamp(-5).replace(year=1969),
    ]
    assert apply_column_function(spark, utc_date, times, "timestamp") == [
        time.date() for time in times
    ]
    assert apply_column_function(spark, utc_hour, times, "timestamp") == [23, 0, 23]

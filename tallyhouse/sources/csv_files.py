"""Parallel reader for CSV files with a header, using the same parsing rules for any input size.

All fields are read as strings. A record ends at an LF or CRLF outside quotes. A field is quoted if
its first character is a quote, and must then end with the closing quote. Inside a quoted field, a
doubled quote is an escaped quote and everything else, including line breaks, is literal. A quote
anywhere else is ordinary text, as in ``12" wide``. Records containing only spaces are skipped.
"""

import csv
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedFileError, MissingColumnError
from tallyhouse.functions.csv_fields import unquote, strip_bom
from tallyhouse.functions.quoting import identifier, literal, literal_list
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_conf_bytes
from tallyhouse.sources import files
from tallyhouse.sources.lines import number_lines
from tallyhouse.sources.scratch import scratch_table

MAX_HEADER_VARIANTS = 1_000
LINES_PER_STRETCH = 100_000
WHOLE_FILE_BYTES = 4 << 20

_WILDCARD = re.compile(r"[\\*?\[\]{}]")

# Possessive quantifiers keep matching linear and avoid stack overflows.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'
# Record boundaries are matched leniently so that a malformed record can be reported as a whole.
_ANY_FIELD = rf'(?:{_OPEN_FIELD}"?+)?+[^,\n]*+'
_RECORD = literal(rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)\n?")
_UNCLOSED_QUOTE = literal(rf"^(?:{_ANY_FIELD},)*+{_OPEN_FIELD}\z")
_WELL_FORMED = literal(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def read_csv(
    spark: SparkSession, paths: list[str], required: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files or folders, resolving columns case-insensitively from each file's header.

    Short records are padded with nulls. A record with too many fields or invalid quoting fails the
    job that reads it, with the file name in the error. Raises `MissingColumnError` if any file
    lacks a `required` column.
    """
    records, headers = _read_records(spark, paths)
    headers = headers or {paths[0]: ""}
    column_positions: dict[str, dict[int, int]] = {}
    canonical_names, field_counts = {}, {}
    for variant, (file_name, header) in enumerate(headers.items()):
        names = _parse_header(header)
        if missing := [name for name in required if name not in map(str.lower, names)]:
            raise MissingColumnError(file_name, missing)
        field_counts[variant] = len(names)
        for position, name in enumerate(names):
            column_positions.setdefault(
                canonical_names.setdefault(name.lower(), name), {}
            )[variant] = position

    def variant_expr(values: Mapping[int, int]) -> str:
        cases = " ".join(
            f"WHEN {variant} THEN {value}" for variant, value in values.items()
        )
        return f"CASE form {cases} END" if len(headers) > 1 else str(values[0])

    return _map_fields_to_columns(
        records,
        {name: variant_expr(positions) for name, positions in column_positions.items()},
        variant_expr(field_counts),
    )


def _strip_trailing_cr(text: str) -> str:
    return rf"IF(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def _clean_records(records: DataFrame) -> DataFrame:
    return records.withColumn("text", F.expr(_strip_trailing_cr("text"))).filter(
        "trim(text) != ''"
    )


def _has_unclosed_quote(line: str) -> str:
    return f"""(contains({line}, '"') AND {line} RLIKE {_UNCLOSED_QUOTE})"""


def _raise_error_expr(message: str, detail: str) -> str:
    return f"raise_error(concat(file_name, ': {message}: ', left({detail}, 200)))"


def _split_fields_expr(record: str) -> str:
    return (
        f"""CASE WHEN contains({record}, '"') IS NOT TRUE THEN split({record}, ',') """
        f"WHEN {record} RLIKE {_WELL_FORMED} "
        f"THEN regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1) "
        f"ELSE {_raise_error_expr('a quote is not closed at the end of its field', record)} END"
    )


def _map_fields_to_columns(
    records: DataFrame, places: Mapping[str, str], width: str
) -> DataFrame:
    extra_fields_error = _raise_error_expr("more fields than the header", "text")
    column_positions = {identifier(name): position for name, position in places.items()}
    return (
        records.selectExpr("*", f"{_split_fields_expr('text')} AS fields")
        .withColumn(
            "fields",
            F.expr(f"IF(size(fields) > {width}, {extra_fields_error}, fields)"),
        )
        .selectExpr(
            *(
                f"get(fields, {position}) AS {name}"
                for name, position in column_positions.items()
            )
        )
        .selectExpr(
            *(f"nullif({unquote(name)}, '') AS {name}" for name in column_positions)
        )
    )


def _parse_header(header: str) -> list[str]:
    """Parse a header into column names, suffixing empty or duplicate names with their position."""
    names: list[str] = []
    for position, name in enumerate(
        next(csv.reader(re.split(r"[\r\n]", header)[:1]), [])
    ):
        is_new = name and name.lower() not in map(str.lower, names)
        names.append(name if is_new else f"{name}_{position}")
    return names


def _read_records(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the data records and the distinct headers, each keyed by a sample file name.

    When headers differ, the ``form`` column holds the index of each record's header variant.
    The three read strategies partition the work differently but produce the same records.
    """
    patterns = [_WILDCARD.sub(r"\\\g<0>", path) for path in paths]
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if files.fits_size_limit(spark, paths, min(max_partition_bytes, WHOLE_FILE_BYTES)):
        contents = spark.read.text(patterns, wholetext=True)
        return _split_whole_files(
            contents.selectExpr("_metadata.file_name", "value AS content")
        )

    lines = spark.read.text(patterns, lineSep="\n")
    lines = _clean_records(lines.selectExpr("_metadata.file_name", "value AS text"))
    file_name, header = lines.first() or (paths[0], "")
    if _can_skip_line_numbering(lines, header):
        return lines.filter(F.col("text") != header), {file_name: header}
    return _assemble_records(number_lines(spark, patterns, separator="\n"))


def _split_whole_files(contents: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Like `_read_records`, for input with one (``file_name``, ``content``) row per file."""
    raw_records_expr = f"regexp_extract_all({strip_bom('content')}, {_RECORD}, 1)"
    clean_records_expr = f"filter(transform({raw_records_expr}, text -> {_strip_trailing_cr('text')}), text -> trim(text) != '')"
    record_arrays = contents.selectExpr("file_name", f"{clean_records_expr} AS texts")
    headers = _collect_header_variants(
        record_arrays.selectExpr("file_name", "get(texts, 0) AS text").coalesce(1)
    )
    with_variant = record_arrays.select(
        "*", _header_variant_index("get(texts, 0)", headers)
    )
    records = with_variant.selectExpr(
        "file_name", "form", "posexplode(texts) AS (place, text)"
    )
    return records.filter("place > 0"), headers


def _collect_header_variants(headers: DataFrame) -> dict[str, str]:
    """Collect each distinct header ``text``, keyed by the name of one file that uses it."""
    variants = (
        headers.groupBy("text").agg(F.min("file_name")).take(MAX_HEADER_VARIANTS + 1)
    )
    if len(variants) > MAX_HEADER_VARIANTS:
        raise MalformedFileError(
            variants[-1][1], f"one of over {MAX_HEADER_VARIANTS} different headers"
        )
    return dict(sorted((file_name, text) for text, file_name in variants if text))


def _header_variant_index(header: str, variants: Mapping[str, str]) -> Column:
    header_literals = literal_list(variants.values() or [""])
    return F.expr(f"array_position(array({header_literals}), {header}) - 1 AS form")


def _can_skip_line_numbering(lines: DataFrame, header: str) -> bool:
    """Return whether all records are single-line and every file has `header` as its first line only."""
    flagged_lines = lines.select(
        "file_name",
        F.monotonically_increasing_id().alias("serial"),
        (F.col("text") == header).alias("is_header"),
        F.expr(f"{_has_unclosed_quote('text')} AS is_open"),
    )
    is_plain = "min(serial) <=> max(IF(is_header, serial, NULL)) AND NOT any(is_open) AS is_plain"
    return (
        flagged_lines.groupBy("file_name")
        .agg(F.expr(is_plain))
        .filter("NOT is_plain")
        .isEmpty()
    )


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Like `_read_records`, for numbered lines. Only multiline records are shuffled for reassembly."""
    lines = lines.withColumnRenamed("line_text", "text")
    first_lines = (
        _clean_records(lines)
        .groupBy("file_name")
        .agg(F.expr("min(struct(line_no, text)) AS top"))
    )
    header_lines = scratch_table(first_lines)
    headers = _collect_header_variants(header_lines.select("file_name", "top.text"))

    multiline_index = _find_multiline_records(lines)
    join_keys = ["file_name", "line_no"]
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, text))).text"
    multiline_records = (
        lookup(lines, multiline_index, join_keys, "inner")
        .groupBy("file_name", "first_line")
        .agg(F.expr(rf"array_join({sorted_lines_expr}, '\n') AS text"))
    )
    records = _clean_records(
        lookup(lines, multiline_index, join_keys, "anti").union(multiline_records)
    )
    variant = _header_variant_index("top.text", headers)
    header_metadata = header_lines.select(
        "file_name", F.col("top.line_no").alias("top"), variant
    )
    return (
        lookup(records, header_metadata, ["file_name"]).filter("line_no > top"),
        headers,
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``.

    ``opens`` is true if a line ends inside quotes when it starts outside them, and ``stays`` is true
    if it ends inside quotes when it starts inside them. These state transitions are composed within
    each chunk of a file (``stretch``) and then across chunks, so no task has to process more than
    one chunk, or one summary row per chunk.
    """
    chunk_window = "PARTITION BY file_name, stretch ORDER BY line_no"
    file_window = "PARTITION BY file_name ORDER BY stretch"
    transitions = lines.filter("""contains(text, '"')""").selectExpr(
        "file_name",
        "line_no",
        f"line_no div {LINES_PER_STRETCH} AS stretch",
        f"{_has_unclosed_quote('text')} AS opens",
        f"""concat('"', text) RLIKE {_UNCLOSED_QUOTE} AS stays""",
    )
    quote_states = "transform(steps, step -> IF(starts_inside, step.stays, step.opens))"
    is_state_change = "states[i] != coalesce(get(states, i - 1), starts_inside)"
    last_line = "IF(pos + 1 < size(changes), changes[pos + 1], next_change)"
    unclosed_quote_error = _raise_error_expr(
        "a quote is not closed", "concat('line ', first_line)"
    )
    return scratch_table(
        _accumulate_quote_state(transitions, chunk_window)
        .groupBy("file_name", "stretch")
        .agg(F.expr("sort_array(collect_list(struct(line_no, opens, stays))) AS steps"))
        .selectExpr(
            "*",
            *(f"element_at(steps, -1).{flag} AS {flag}" for flag in ("opens", "stays")),
        )
        .transform(_accumulate_quote_state, file_window)
        .selectExpr("*", f"lag(opens, 1, false) OVER ({file_window}) AS starts_inside")
        .selectExpr("*", f"{quote_states} AS states")
        .selectExpr(
            "*", f"filter(steps.line_no, (line, i) -> {is_state_change}) AS changes"
        )
        .selectExpr(
            *("file_name", "starts_inside", "changes"),
            f"lead(get(changes, 0)) IGNORE NULLS OVER ({file_window}) AS next_change",
        )
        .selectExpr("*", "posexplode(changes) AS (pos, first_line)")
        .filter("(pos % 2 = 1) = starts_inside")
        .selectExpr(
            "file_name",
            f"explode(sequence(first_line, coalesce({last_line}, {unclosed_quote_error}))) AS line_no",
            "first_line",
        )
    )


def _accumulate_quote_state(effects: DataFrame, window: str) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition over `window`.

    A row either resets the state to a fixed value, preserves it or toggles it. The result is
    therefore the most recent reset value, toggled once for each toggling row since then.
    """
    toggle_parity = f"count_if(opens AND NOT stays) OVER ({window}) % 2 = 1"
    last_reset = (
        f"last(IF(opens = stays, opens != flipped, NULL), true) OVER ({window})"
    )
    return (
        effects.withColumn("flipped", F.expr(toggle_parity))
        .withColumn("fixed", F.expr(last_reset))
        .withColumn("opens", F.expr("coalesce(fixed, false) != flipped"))
        .withColumn("stays", F.expr("coalesce(fixed, true) != flipped"))
    )

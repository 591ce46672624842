"""Tests for CSV validation and type casting against a character-by-character reference parser.

All lines are synthetic, and most are deliberately malformed.
"""

import random
from fractions import Fraction

import pytest

from hearthledger.functions.csv_lines import MAX_CODEGEN_COLUMNS, CsvFormat, Field
from hearthledger.sources.extraction import Extraction
from tests.comparing import sort_rows, rows_of

LAYOUT = [
    Field("name", "string", True),
    Field("size", "int", True),
    Field("serial", "bigint"),
    Field("value", "double"),
    Field("odd. name`", "string"),
]
TOKENS = [
    *("", "NA", "N/A", "NaN", "NULL", '"NA"', '""', " NA", "null", " "),
    *(
        "07",
        "7.0",
        "7.00",
        " 7 ",
        '" 7"',
        "-0",
        "-7",
        "7.5",
        "7.",
        ".5",
        "+7",
        "1e3",
        "7\t",
        "٧",
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "0" * 30 + "1"),
    *("9223372036854775807.0", "9223372036854775808", "-9223372036854775808"),
    *(
        "14.10",
        '"a,b"',
        '"say ""hi"""',
        '"open',
        'mid"dle',
        '"a"b',
        ' "a"',
        "é😀",
        "\\",
        "\u2028",
    ),
]


def split_fields(line: str) -> list[str] | None:
    tokens, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    fields = []
    for token in tokens:
        if '"' in token:
            unquoted = token[1:-1]
            if token != f'"{unquoted}"' or '"' in unquoted.replace('""', ""):
                return None
            token = unquoted.replace('""', '"')
        fields.append(token)
    return fields


def parse_number(text: str, data_type: str) -> int | float | None:
    parts = text.strip(" ").removeprefix("-").split(".")
    if len(parts) > 2 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    if data_type == "double":
        return float(text)
    number = Fraction(text)
    limit = 2 ** (31 if data_type == "int" else 63)
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


def parse_line(line: str, layout: list[Field]) -> tuple[tuple | None, tuple | None]:
    """Return (typed row, None) for a valid line, or (None, (reason, column)) for a rejected one."""
    fields, row = split_fields(line), []
    if fields is None or len(fields) != len(layout):
        return None, ("shape", None)
    for text, (name, data_type, is_required) in zip(fields, layout):
        if text in CsvFormat.null_tokens:
            if is_required:
                return None, ("missing", name)
            row.append(None)
        else:
            row.append(text if data_type == "string" else parse_number(text, data_type))
            if row[-1] is None:
                return None, ("type", name)
    return tuple(row), None


def build_extraction(spark, folder, layout, lines) -> Extraction:
    header = ",".join("h" * len(layout))
    (folder / "level_1.csv").write_text("\n".join([header, *lines]), encoding="utf-8")
    return Extraction.of_folder(spark, str(folder), {1: layout})


@pytest.mark.parametrize("padding", [0, MAX_CODEGEN_COLUMNS], ids=["narrow", "wide"])
def test_parsed_and_rejected_lines_match_reference_parser(spark, tmp_path, padding):
    rng = random.Random(padding)
    layout = LAYOUT + [Field(f"extra_{i}", "int") for i in range(padding)]
    lines = [
        ",".join(
            rng.choice(TOKENS) if rng.random() < 0.4 else "1"
            for _ in range(rng.choice([4, 5, 5, 5, 5, 5, 5, 6]))
        )
        + ",2" * padding
        for _ in range(4000)
    ]
    extraction = build_extraction(spark, tmp_path, layout, ["", "   ", *lines])
    parsed_lines = [(line, *parse_line(line, layout)) for line in lines]
    assert rows_of(extraction.level(1)) == sort_rows(
        row for _, row, _ in parsed_lines if row
    )
    rejected_df = extraction.rejected_lines()
    expected = sort_rows((line, *error) for line, _, error in parsed_lines if error)
    assert rows_of(rejected_df, "line_text", "reason", "column_name") == expected


def test_very_long_lines_do_not_overflow_or_hang(spark, tmp_path):
    text = 'a"' * 200_000
    lines = [
        '"' + text.replace('"', '""') + '",1,1,1,x',
        '"' + "a," * 200_000,
        '"a",' * 200_000,
        "x," + "0" * 200_000 + "x,1,1,x",
        "x,1,1," + "9" * 200_000 + ",x",
    ]
    extraction = build_extraction(spark, tmp_path, LAYOUT, lines)
    assert rows_of(extraction.level(1), "name") == [(text,)]
    reasons = rows_of(extraction.rejected_lines(), "reason", "column_name")
    assert reasons == [
        ("shape", None),
        ("shape", None),
        ("type", "size"),
        ("type", "value"),
    ]


@pytest.mark.parametrize(
    "options", [{"delimiter": "||"}, {"quote": ","}, {"delimiter": "."}]
)
def test_rejects_ambiguous_formats(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)

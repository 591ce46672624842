"""Strict validation of raw CSV lines using Spark string expressions.

Spark's CSV reader repairs stray quotes, pads short lines and supports only one null token. Survey
files need strict parsing: a line either matches its layout exactly or is rejected with a reason.
Lines are validated with a regex built from the layout, and only rejected lines are inspected field
by field.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal, sql_in
from hearthledger.schema import quote_identifier


class Field(NamedTuple):
    """A column definition in a level's layout."""

    column_name: str
    data_type: str
    is_required: bool = False


Layout = Sequence[Field]


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect of the raw files. The encoding must be UTF-8, US-ASCII or ISO-8859-1."""

    delimiter: str = ","
    quote: str = '"'
    null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NaN", "NULL")
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise ValueError(
                "The delimiter and the quote must be two different characters"
            )
        if {self.delimiter, self.quote} & set(
            "0123456789.- " + "".join(self.null_tokens)
        ):
            raise ValueError(
                "The delimiter and the quote must not occur in numbers or null tokens"
            )


def _bounded_digits_pattern(limit: int) -> str:
    """Build a regex matching the integers from 0 to `limit`, allowing leading zeros."""
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(below_limit_patterns)}|{digits})"
    )


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return rf" *+(?:{_bounded_digits_pattern(bound - 1)}|-{_bounded_digits_pattern(bound)})(?:\.0++)? *+"


NUMBER_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": r" *+-?(?=[0-9])0*+[0-9]{0,308}+(?:\.[0-9]++)? *+",
}
DATA_TYPES = ("string", *NUMBER_PATTERNS)

# Fast path covering nearly all numbers: unquoted, unsigned and too short to overflow.
COMMON_NUMBER_PATTERNS = {
    "int": r" *+\d{1,9}+(?:\.0)?+ *+",
    "bigint": r" *+\d{1,18}+(?:\.0)?+ *+",
    "double": r" *+\d{1,18}+(?:\.\d++)?+ *+",
}

# Whole-stage codegen fuses a projection into one method, which exceeds the JVM's JIT size limit
# with more casts than this. A projection containing a lambda is split into smaller methods instead.
MAX_CODEGEN_COLUMNS = 24


class CsvLineParser:
    """Builds expressions that parse and validate `line_text` and `fields` for one CSV format.

    Each field is matched atomically, so matching time is linear in the line length.
    """

    def __init__(self, csv_format: CsvFormat) -> None:
        self.format = csv_format
        self._delimiter = re.escape(csv_format.delimiter)
        self._quote = quote = re.escape(csv_format.quote)
        self._bare_text = f"[^{quote}{self._delimiter}]*+"
        self._quoted_text = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
        self._any_field = f"(?:{quote}{self._quoted_text}{quote}|{self._bare_text})"
        self._any_line = f"{self._any_field}(?:{self._delimiter}{self._any_field})*+"

    def is_blank(self) -> Column:
        """Check whether a line is empty or contains only spaces."""
        return F.expr("ltrim(line_text) = ''")

    def fits(self, layout: Layout) -> Column:
        """Check that a line is valid UTF-8 with the layout's field count, required values and types.

        A fast-path regex accepts typical lines; the rest fall back to the full regex.
        """
        full_patterns = {
            name: self._maybe_quoted(pattern)
            for name, pattern in NUMBER_PATTERNS.items()
        }
        terminators = [self._delimiter] * (len(layout) - 1) + [r"\z"]

        def matches(number_patterns: Mapping[str, str]) -> Column:
            field_patterns = (
                self._cell(field, number_patterns, end)
                for field, end in zip(layout, terminators)
            )
            return F.rlike("line_text", F.lit(r"\A" + "".join(field_patterns)))

        return F.is_valid_utf8("line_text") & (
            matches(COMMON_NUMBER_PATTERNS) | matches(full_patterns)
        )

    def width(self, header: str) -> int | None:
        """Return the number of fields in a header, or None if its quoting is malformed."""
        if not re.fullmatch(self._any_line, header):
            return None
        return len(
            re.findall(
                self._any_field + self._delimiter, header + self.format.delimiter
            )
        )

    def fields(self) -> Column:
        """Split a line into fields and strip their outer quotes. Malformed quoting yields null."""
        quote, delimiter = self._quote, self._delimiter
        line_pattern = rf"\A{self._any_line}\z"
        field_pattern = f"{quote}?((?<={quote}){self._quoted_text}|{self._bare_text}){quote}?{delimiter}"
        return F.expr(
            f"""CASE WHEN NOT contains(line_text, {literal(self.format.quote)})
                         THEN split(line_text, {literal(delimiter)}, -1)
                     WHEN line_text RLIKE {literal(line_pattern)}
                         THEN regexp_extract_all(
                             line_text || {literal(self.format.delimiter)}, {literal(field_pattern)}, 1)
                END"""
        )

    def fitting_fields(self, layout: Layout) -> Column:
        """Split a validated line into `fields`, using a plain split if its quotes are redundant."""
        quote = self.format.quote
        delimiter = self.format.delimiter
        quotes_are_redundant = F.expr(
            f"""NOT contains(line_text, {literal(quote * 2)}) AND {len(layout) - 1} =
                length(line_text) - length(replace(line_text, {literal(delimiter)}))"""
        )
        unquoted = F.split(F.replace("line_text", F.lit(quote)), self._delimiter)
        is_quoted = F.col("line_text").contains(quote)
        return F.when(is_quoted & quotes_are_redundant, unquoted).otherwise(
            self.fields()
        )

    def value(self, field_expr: str, data_type: str, is_required: bool = False) -> str:
        """Build SQL that converts one field of a validated line to `data_type`."""
        quote = self.format.quote
        if data_type == "string":
            typed_expr = (
                f"replace({field_expr}, {literal(quote * 2)}, {literal(quote)})"
            )
        elif data_type == "double":
            typed_expr = f"CAST({field_expr} AS DOUBLE)"
        else:
            typed_expr = f"CAST(substring_index({field_expr}, '.', 1) AS {data_type})"
        is_null = sql_in(field_expr, self.format.null_tokens)
        return typed_expr if is_required else f"IF({is_null}, NULL, {typed_expr})"

    def typed_columns(self, layout: Layout) -> list[str]:
        """Build SQL expressions that cast and alias `fields` to the layout's columns by position."""
        field_exprs = [f"fields[{index}]" for index in range(len(layout))]
        if len(layout) > MAX_CODEGEN_COLUMNS:
            field_exprs[0] = "transform(slice(fields, 1, 1), text -> text)[0]"
        return [
            f"{self.value(field_expr, data_type, is_required)} AS {quote_identifier(name)}"
            for field_expr, (name, data_type, is_required) in zip(field_exprs, layout)
        ]

    def first_fault(self) -> Column:
        """Validate `fields` against `layout`; return the first error's `reason` and `column_name`."""
        type_error_clauses = " ".join(
            f"WHEN field.data_type = '{name}' AND text NOT RLIKE {literal(anchored)} THEN 'type'"
            for name, anchored in (
                (name, rf"\A{pattern}\z") for name, pattern in NUMBER_PATTERNS.items()
            )
        )
        field_errors = f"""zip_with(fields, layout, (text, field) -> named_struct(
            'reason', CASE WHEN {sql_in("text", self.format.null_tokens)}
                           THEN IF(field.is_required, 'missing', NULL) {type_error_clauses} END,
            'column_name', field.column_name))"""
        return F.expr(
            f"""IF(is_valid_utf8(line_text) AND array_size(fields) = array_size(layout),
                   get(filter({field_errors}, fault -> fault.reason IS NOT NULL), 0),
                   named_struct('reason', IF(is_valid_utf8(line_text), 'shape', 'encoding'),
                                'column_name', CAST(NULL AS STRING)))"""
        )

    def _cell(self, field: Field, number_patterns: Mapping[str, str], end: str) -> str:
        """Build the regex for one valid field, including its terminator `end`."""
        tokens = "|".join(map(re.escape, self.format.null_tokens))
        null_pattern = (
            self._maybe_quoted(tokens if self.format.null_tokens else "(?!)") + end
        )
        value_pattern = number_patterns.get(field.data_type, self._any_field) + end
        if not field.is_required:
            return f"(?>{value_pattern}|{null_pattern})"
        may_match_null = field.data_type == "string" or any(map(str.isdigit, tokens))
        return (
            f"(?>(?!{null_pattern}){value_pattern})"
            if may_match_null
            else f"(?>{value_pattern})"
        )

    def _maybe_quoted(self, pattern: str) -> str:
        return f"(?:{pattern}|{self._quote}(?:{pattern}){self._quote})"

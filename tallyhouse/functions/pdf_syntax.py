"""Regex parsing of the PDF 1.4 structures needed for text extraction (ISO 32000-1, clauses 7 and 9).

Bytes are decoded as Latin-1, one character per byte. Unmatched input yields null or an empty result, never an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.text import null_if_empty

_LATIN1 = "ISO-8859-1"


def _build_nested_pattern(opening: str, body: str, closing: str, depth: int = 5) -> str:
    inner = (
        f"|{_build_nested_pattern(opening, body, closing, depth - 1)}" if depth else ""
    )
    return f"{opening}(?:{body}{inner})*+{closing}"


_NAME_CHARACTER = r"[^\s\x00/\[\]()<>{}%]"
_NAME = f"/{_NAME_CHARACTER}*+"
_NUMBER = r"[+-]?[0-9.]++"
_REFERENCE = r"([0-9]{1,9})\s++[0-9]++\s++R"
_HEX = r"<[0-9A-Fa-f\s]*+>"
_STRING = "|".join([_HEX, _build_nested_pattern(r"\(", r"[^\\()]++|\\.", r"\)")])
_DICTIONARY = _build_nested_pattern("<<", f"[^<>(]++|{_STRING}", ">>")

_COMMENT = r"%[^\r\n]*+"
_OPERANDS = rf"(?:[\s\x00\[\]]++|{_COMMENT}|<<|>>|{_NUMBER}|{_NAME}|{_STRING})*+"
_INLINE_IMAGE = r"BI\s.*?\sEI(?!\S)"
_OPERATOR = r"""[A-Za-z'"][A-Za-z0-9*]*+"""

# Character codes are two bytes, which bounds the size of any code range.
_CODE_SPACE_SIZE = 1 << 16


def decode_latin1(content: Column | str) -> Column:
    """Decode bytes as Latin-1, one character per byte."""
    return F.decode(content, _LATIN1)


def extract_xref_table(content: Column) -> Column:
    """Return a complete PDF's xref ``table`` (including the trailer) and its ``start`` offset, or null if invalid."""
    tail = decode_latin1(
        F.substring(content, F.greatest(F.length(content) - 1023, F.lit(1)), 1024)
    )
    start = _extract_first(
        tail, r"startxref\s++([0-9]++)\s++%%EOF[\s\x00]*+\z"
    ).try_cast("int")

    def read_xref(offset: Column) -> Column:
        table = decode_latin1(F.substr(content, offset + 1))
        is_pdf = (decode_latin1(F.substring(content, 1, 5)) == "%PDF-") & (
            offset < F.length(content)
        )
        return F.when(
            is_pdf & table.startswith("xref"),
            F.struct(offset.alias("start"), table.alias("table")),
        )

    return let(start, read_xref)


def extract_objects(content: Column, xref: Column) -> Column:
    """Return the ``number``, ``head`` and any ``stream`` bytes of each object listed by ``extract_xref_table``."""

    def parse_object(text: Column) -> Column:
        head = _extract_first(
            text,
            r"(?s)\A\s*+[0-9]++\s++[0-9]++\s++obj\s*+(.*?)(?:stream\r?\n|endobj\s*+\z)",
        )
        stream = F.encode(
            _extract_first(text, r"(?s)\A(?>.*?stream\r?\n)(.*)endstream"), _LATIN1
        )
        number = _extract_first(text, r"\A\s*+([0-9]++)").try_cast("int")
        return F.struct(
            number.alias("number"), head.alias("head"), stream.alias("stream")
        )

    def split_objects(pdf: Column, starts: Column) -> Column:
        ends = F.slice(F.array_append(starts, xref["start"]), 2, F.size(starts))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: decode_latin1(F.substring(pdf, start + 1, end - start)),
        )

    xref_offsets = _extract_all(xref["table"], "([0-9]{10}) [0-9]{5} n").cast(
        "array<bigint>"
    )
    starts = F.sort_array(
        F.filter(xref_offsets, lambda start: start < xref["start"])
    ).cast("array<int>")
    # Bind the binary column once, since every reference to it would copy the entire value.
    return F.transform(
        let(
            content,
            lambda pdf: let(starts, lambda offsets: split_objects(pdf, offsets)),
        ),
        parse_object,
    )


def entry(dictionary: Column | str, key: str) -> Column:
    """Return the raw value for ``key`` if it is a reference, a name, a flat array or a dictionary."""
    return _extract_first(
        dictionary,
        rf"(?s)/{key}(?!{_NAME_CHARACTER})\s*+({_REFERENCE}|{_NAME}|\[[^\]]*+\]|{_DICTIONARY})",
    )


def parse_reference(value: Column | str) -> Column:
    """Return the object number of an indirect reference, or null for a direct value."""
    return _extract_first(value, rf"\A{_REFERENCE}").cast("int")


def references(value: Column | str) -> Column:
    """Return the object numbers of all indirect references in a value, in order."""
    return _extract_all(value, _REFERENCE).cast("array<int>")


def extract_named_references(dictionary: Column | str) -> Column:
    """Return the ``name`` and object ``number`` of each entry that is an indirect reference."""
    names, numbers = (
        _extract_all(dictionary, rf"({_NAME})\s++{_REFERENCE}", group)
        for group in (1, 2)
    )
    return F.arrays_zip(names.alias("name"), numbers.cast("array<int>").alias("number"))


def operations(content: Column | str) -> Column:
    """Split a content stream after each operator, preserving every byte and stopping at the first invalid syntax."""
    return _extract_all(
        content, rf"(?s)\G{_OPERANDS}(?:{_INLINE_IMAGE}|{_OPERATOR}|\z)", 0
    )


def operator(operation: Column | str) -> Column:
    """Extract the operator from an element of ``operations``."""
    return _extract_first(operation, rf"(?s)\A{_OPERANDS}({_OPERATOR})")


def get_number_operand(operation: Column | str, index: int) -> Column:
    """Return the operand at zero-based ``index`` of an operation with only numeric operands."""
    return F.get(_extract_all(operation, _NUMBER, 0), index).try_cast("double")


def get_name_operand(operation: Column | str) -> Column:
    """Return an operation's first name operand."""
    return _extract_first(operation, f"({_NAME})")


def extract_character_codes(operation: Column | str) -> Column:
    """Extract the two-byte character codes from an operation's strings, each as four hex digits."""

    def token_to_hex(token: Column) -> Column:
        escaped = F.substr(token, F.lit(2))
        octal_as_hex = F.lpad(F.hex(F.conv(escaped, 8, 10).cast("int") % 256), 2, "0")
        # A backslash before a line break is a line continuation and produces no character.
        unescaped = F.when(
            token.startswith("\\"), F.translate(escaped, "nrtbf\r\n", "\n\r\t\b\f")
        ).otherwise(token)
        return F.when(token.rlike(r"\A\\[0-7]"), octal_as_hex).otherwise(
            F.hex(F.encode(unescaped, _LATIN1))
        )

    def string_to_hex(string: Column) -> Column:
        body = F.substr(string, F.lit(2), F.length(string) - 2)
        literal = F.array_join(
            F.transform(
                _extract_all(body, r"(?s)\\[0-7]{1,3}|\\\r\n|\\.|[^\\]++", 0),
                token_to_hex,
            ),
            "",
        )
        return F.when(string.startswith("<"), _extract_hex_digits(body)).otherwise(
            literal
        )

    strings = _extract_all(operation, f"(?s){_COMMENT}|({_STRING})")
    return _extract_all(
        F.array_join(F.transform(strings, string_to_hex), ""), "....", 0
    )


def parse_tounicode_cmap(cmap: Column | str) -> Column:
    """Parse a ToUnicode CMap into structs of character ``code`` and UTF-16 code ``units``, both hex-encoded."""

    def extract_entries(section: str, pattern: str) -> Column:
        return _extract_all(
            F.array_join(
                _extract_all(cmap, f"(?s)begin{section}(.*?)end{section}"), " "
            ),
            pattern,
            0,
        )

    def to_int(digits: Column) -> Column:
        return F.conv(F.substring(digits, -4, 4), 16, 10).cast("int")

    def to_hex(number: Column) -> Column:
        return F.lpad(F.hex(number % _CODE_SPACE_SIZE), 4, "0")

    def build_mapping(code: Column, units: Column) -> Column:
        return F.struct(to_hex(code).alias("code"), units.alias("units"))

    def extract_hex_strings(line: Column) -> Column:
        return F.transform(_extract_all(line, _HEX, 0), _extract_hex_digits)

    def parse_bfchar(line: Column) -> Column:
        return let(
            extract_hex_strings(line),
            lambda fields: build_mapping(to_int(fields[0]), fields[1]),
        )

    def parse_bfrange(line: Column) -> Column:
        def expand_range(fields: Column) -> Column:
            def get_units(index: Column) -> Column:
                incremented = F.concat(
                    F.left(fields[2], F.length(fields[2]) - 4),
                    to_hex(to_int(fields[2]) + index),
                )
                return F.when(line.contains("["), F.get(fields, index + 2)).otherwise(
                    incremented
                )

            return F.transform(
                F.sequence(to_int(fields[0]), to_int(fields[1])),
                lambda code, i: build_mapping(code, get_units(i)),
            )

        return F.coalesce(let(extract_hex_strings(line), expand_range), F.array())

    char_mappings = F.transform(
        extract_entries("bfchar", rf"{_HEX}\s*+{_HEX}"), parse_bfchar
    )
    range_mappings = F.transform(
        extract_entries("bfrange", rf"{_HEX}\s*+{_HEX}\s*+(?:{_HEX}|\[[^\]]*+\])"),
        parse_bfrange,
    )
    return F.concat(F.flatten(range_mappings), char_mappings)


def decode_utf16_hex(units: Column) -> Column:
    """Decode hex-encoded UTF-16, replacing unpaired surrogates with U+FFFD."""
    hex_chars = _extract_all(units, "D[89AB]..D[C-F]..|....", 0)
    sanitized = F.transform(
        hex_chars,
        lambda char: F.when(char.rlike(r"\AD[89A-F]..\z"), "FFFD").otherwise(char),
    )
    return F.decode(F.unhex(F.array_join(sanitized, "")), "UTF-16BE")


def _extract_hex_digits(string: Column) -> Column:
    """Return the digits of a hex string, right-padded with a zero if their count is odd."""
    hex_digits = F.upper(F.regexp_replace(string, "[^0-9A-Fa-f]", ""))
    return let(
        hex_digits,
        lambda digits: F.concat(digits, F.repeat(F.lit("0"), F.length(digits) % 2)),
    )


def _extract_first(text: Column | str, pattern: str) -> Column:
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def _extract_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)

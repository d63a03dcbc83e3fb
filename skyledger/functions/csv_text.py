"""SQL expressions for parsing CSV text. Each function takes and returns SQL expression strings.

Spark's CSV reader applies one header to a whole directory and cannot number records, so logs with
per-file headers are parsed with these expressions instead. A quote opens a quoted field only at
the start of the field, and only if it has a closing quote; any other quote is treated as a literal.
"""

# CSV field values that are treated as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
# Matches a line whose last field has an unclosed quote.
UNCLOSED_QUOTE_PATTERN = rf'(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def _strip_bom(text: str) -> str:
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def split_records(text: str) -> str:
    """Split file contents into records, header first, dropping line endings and empty lines."""
    return f"regexp_extract_all({_strip_bom(text)}, r'{RECORD_PATTERN}', 0)"


def extract_header(text: str) -> str:
    """Extract the first record of a file, or an empty string if it has none."""
    return f"regexp_extract({_strip_bom(text)}, r'{RECORD_PATTERN}', 0)"


def ends_inside_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a quoted field continues past the end of this line."""
    normalised_line = f"""'"' || {line}""" if starts_in_quotes else line
    return rf"""if(contains({line}, '"'), rlike({normalised_line}, r'^{UNCLOSED_QUOTE_PATTERN}\z'), {starts_in_quotes})"""


def _unquote(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def split_fields(record: str) -> str:
    """Split a record into unquoted fields."""
    raw_fields = f"regexp_extract_all({record} || ',', r'{_FIELD_PATTERN}', 1)"
    unquoted_fields = f"transform({raw_fields}, field -> {_unquote('field')})"
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def token_to_null(text: str) -> str:
    return f"if({text} IN {NULL_TOKENS}, NULL, {text})"


def is_number(text: str) -> str:
    """Check whether `text` is a number in decimal or scientific notation. Null input gives null."""
    return f"rlike({text}, r'{_NUMBER_PATTERN}')"

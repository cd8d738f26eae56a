"""Column functions that turn Python 2 literal payload text into JSON.

The poller publishes ``str()`` of the decoded API response, so payloads look like
``[{u'name': u'St Ann\\'s', u'active': u'True', ..., u'third_party': False}]``.
The conversion rewrites the whole text in a few passes of ``regexp_replace``, so it stays
inside the JVM and its time grows with the length of the text:

* every quoted string (``u'..'``, ``'..'``, ``u".."``, ``".."``) gets double quotes, with raw
  double quotes inside it escaped;
* ``True``/``False``/``None`` (and Python 2 ``10L`` longs) are rewritten outside strings only;
* the escapes only Python knows (``\\'``, ``\\xNN``) are rewritten, where a backslash
  can only stand inside a string.

Text that is already JSON passes through with the same meaning, because JSON
strings contain none of the rewritten escapes.

A pass for text outside strings begins where its last match ended (``\\G``) and steps over whole strings up to the next
match. All quantifiers that can span long strings are possessive, which keeps Java's
regex engine iterative on payloads of hundreds of kilobytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SINGLE_QUOTED_BODY = r"[^'\\]*+(?:\\[\s\S][^'\\]*+)*+"
_DOUBLE_QUOTED_BODY = r'[^"\\]*+(?:\\[\s\S][^"\\]*+)*+'
_STRING = f'"{_DOUBLE_QUOTED_BODY}"'
# A 'u' directly before a quote is a string prefix.
_ANY_STRING = f"""u?(?:'({_SINGLE_QUOTED_BODY})'|"({_DOUBLE_QUOTED_BODY})")"""

# A raw double quote inside a single-quoted string. The first match steps over the text before that string. Each later one
# begins inside the string of the last, and leaves it if it has no more.
_BODY_START = r"""[^'"\\]*+(?:\\[\s\S][^'"\\]*+)*+"""
_TO_NEXT_BODY = f"""(?:[^'"]++|{_STRING}|'{_BODY_START}')*+'"""
_INNER_DOUBLE_QUOTE = rf"""\G((?:\A{_TO_NEXT_BODY}|(?!\A)(?:{_BODY_START}'{_TO_NEXT_BODY})?+){_BODY_START})\""""


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _replaced_where(text: Column, holds: Callable[[Column], Column], pattern: str, replacement: str) -> Column:
    """``regexp_replace`` for those texts only that pass the cheaper test ``holds``."""
    return _bound(text, lambda t: F.when(holds(t), F.regexp_replace(t, pattern, replacement)).otherwise(t))


def _strings_to_json(text: Column) -> Column:
    """Give every quoted string double quotes."""
    escaped = _replaced_where(text, lambda t: t.contains('"') & t.contains("'"), _INNER_DOUBLE_QUOTE, '$1\\\\"')
    return F.regexp_replace(escaped, _ANY_STRING, '"$1$2"')


#: Stands before the text of a number that is kept as a string, which tells it from a string that looks like one.
#: A string that begins with this character itself gets another one in front.
NUMBER_MARK = "\ue000"
_MARK = rf"(?:{NUMBER_MARK}|\\[uU](?:0000)?[eE]000)"
_MARKED_STRING = rf'\G((?:[^"]++|"(?!{_MARK}){_DOUBLE_QUOTED_BODY}")*+")({_MARK}{_DOUBLE_QUOTED_BODY}")'

# An escape that Python may write and JSON lacks: a character beyond the first plane, one in octal digits, or any other
# character after a backslash. Plain text stands between them.
_ESCAPES = r"\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|[^\\]++|\\[\s\S]?"
_ONLY_PYTHON = r'\\[^"\\/bfnrtu]'

_LITERALS = {"True": "true", "False": "false", "None": "null"}
# A number that is a dict value: after a colon, before a comma or closing bracket.
_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
_NO_LITERAL = r"T(?!rue)|F(?!alse)|N(?!one)"
_NEXT_LITERAL = rf'\G((?:[^"TFN]++|{_STRING}|{_NO_LITERAL})*+)(True|False|None)'
_NEXT_LITERAL_OR_NUMBER = (rf'\G((?:[^":TFN]++|{_STRING}|:(?!\s*+{_NUMBER})|{_NO_LITERAL})*+(?::\s*+(?=[-\d]))?+)'
                           rf'(True|False|None|{_NUMBER})')
# Begins a string that stands for a literal or number until it is rewritten. No JSON string holds a bare control character.
_FOUND = f'"{NUMBER_MARK}\x01'

# The digits of a Python 2 long, up to its L.
_LONG = rf'\G((?:[^"\w.]++|{_STRING}|(?!\d++[lL]\b)[\w.]++)*+\d++)[lL]\b'


def _literals_to_json(text: Column, quote_numbers: bool) -> Column:
    """Rewrite Python's literals in text whose strings have double quotes; outside strings these words are only literals.

    With ``quote_numbers`` every numeric dict value becomes a JSON string holding
    ``NUMBER_MARK`` and its exact source text, so parsing into string fields keeps
    ``1.5e-05`` as written instead of the JSON reader's own rendering.
    """
    text = _replaced_where(text, lambda t: t.rlike(r"\d[lL]\b"), _LONG, "$1")
    if quote_numbers:
        text = _replaced_where(text, lambda t: t.contains(NUMBER_MARK) | t.rlike(r"\\[uU](?:0000)?[eE]000"),
                               _MARKED_STRING, f"$1{NUMBER_MARK}$2")
    text = F.regexp_replace(text, _NEXT_LITERAL_OR_NUMBER if quote_numbers else _NEXT_LITERAL, f'$1{_FOUND}$2"')
    for python, json in _LITERALS.items():
        text = F.replace(text, F.lit(f'{_FOUND}{python}"'), F.lit(json))
    return F.replace(text, F.lit(_FOUND), F.lit(f'"{NUMBER_MARK}')) if quote_numbers else text


def plain_text(value: Column) -> Column:
    """A parsed value as the payload has it, without the mark of a number. A list or an object is JSON text."""
    inside = (value.startswith("{") | value.startswith("[")) & value.contains(NUMBER_MARK)
    return (F.when(value.startswith(NUMBER_MARK), F.substr(value, F.lit(2)))
            .when(inside, F.regexp_replace(value, f'"{NUMBER_MARK}(-?[0-9][-+.0-9eE]*)"', "$1")).otherwise(value))


def is_number(value: Column) -> Column:
    """True for a parsed value that the payload has as a number."""
    return value.startswith(NUMBER_MARK) & ~value.startswith(NUMBER_MARK * 2)


def _python_escapes(text: Column) -> Column:
    """Write escapes that only Python knows as JSON does, and keep a backslash that begins none."""
    def as_json(part: Column) -> Column:
        number = F.lpad(F.conv(F.substr(part, F.lit(2)), 8, 16), 4, "0")
        return (F.when(~part.startswith("\\") | ~part.rlike(f"^{_ONLY_PYTHON}"), part)
                .when(F.length(part) == 10, F.decode(F.unhex(F.substring(part, 3, 8)), "UTF-32"))
                .when(part.rlike(r"^\\[0-7]"), F.concat(F.lit("\\u"), number))
                .when(part == "\\a", F.lit("\\u0007")).when(part == "\\v", F.lit("\\u000b"))
                .when(part == "\\\n", F.lit("")).otherwise(F.concat(F.lit("\\"), part)))
    parts = F.transform(F.regexp_extract_all(text, F.lit(_ESCAPES), 0), as_json)
    return F.when(text.rlike(_ONLY_PYTHON), F.array_join(parts, "")).otherwise(text)


def _escapes_to_json(text: Column) -> Column:
    """Rewrite the escapes that JSON lacks. A backslash can only stand inside a string, so this needs no look at strings."""
    text = _replaced_where(text, lambda t: t.contains("\\'"), r"(\\[^'])|\\(')", "$1$2")
    for start, digits, json in (("x", "[0-9a-fA-F]{2}", "u00"), ("U0000", "[0-9a-fA-F]{4}", "u")):
        pattern = rf"\G((?:[^\\]++|\\(?!{start}{digits})[\s\S])*+)\\{start}({digits})"
        text = _replaced_where(text, lambda t, start=start: t.contains(f"\\{start}"), pattern, rf"$1\\{json}$2")
    return _bound(text, _python_escapes)


def literal_to_json(text: Column, quote_numbers: bool = False) -> Column:
    """JSON text for a Python literal.

    ``quote_numbers`` turns numeric dict values into marked strings of their source text
    (see ``_literals_to_json``); the result then parses with exact number text. Strings that begin with the mark
    itself then get another one.
    """
    json = _literals_to_json(_strings_to_json(text), quote_numbers)
    return _bound(json, lambda j: F.when(j.contains("\\"), _escapes_to_json(j)).otherwise(j))


def is_one_value(json: Column) -> Column:
    """True when the text is exactly one complete JSON value.

    As the first of two elements of a list it must leave room for the second: cut-off text
    swallows it, and anything after the value adds an element or breaks the list.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), json, F.lit(", 0]")), "array<string>", strict)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


_OBJECT = r"\{\}"
for _ in range(8):
    _OBJECT = rf'\{{(?:[^"{{}}]++|{_STRING}|{_OBJECT})*+\}}'
# From a record's source to one of its keys: other keys and values, among them objects up to eight deep.
_IN_SOURCE = rf'("source"\s*+:\s*+\{{(?:[^"{{}}]++|{_STRING}|{_OBJECT})*?'


def stored_spelling(json: Column) -> Column:
    """Repaired text with two values of a record's source as the stored flat row spells them: a boolean ``third_party``
    becomes ``"True"`` or ``"False"``, and a null ``document`` becomes ``"None"``, which tells it from an absent one."""
    json = F.regexp_replace(json, _IN_SOURCE + r'"third_party"\s*+:\s*+)true\b', '$1"True"')
    json = F.regexp_replace(json, _IN_SOURCE + r'"third_party"\s*+:\s*+)false\b', '$1"False"')
    return F.regexp_replace(json, _IN_SOURCE + r'"document"\s*+:\s*+)null\b', '$1"None"')


def repair_json(text: Column) -> Column:
    """JSON text with the same meaning as the Python literal (or JSON) ``text``."""
    return stored_spelling(literal_to_json(text))

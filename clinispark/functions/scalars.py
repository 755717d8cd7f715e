"""Scalar ``Column -> Column`` functions.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters Python's str.strip() removes: ASCII white space and separators,
#: NEL, no-break space, the Unicode space separators, line and paragraph separators.
_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
                "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
#: ISO-style date or date-time: space or T separator, optional seconds and fraction.
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
#: A plain decimal number: optional sign, digits with an optional fraction, no exponent.
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
#: A number as Python's ``float()`` reads it from text, exponent allowed.
_FLOAT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_LEADING_FLOAT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)(\s|$)"
#: A zone suffix ('Z', '+05:30', '-0800') directly after a time of day.
_ZONE_SUFFIX = r"(\d{2}:\d{2}(:\d{2})?)(Z|[+-]\d{2}(:?\d{2})?)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col) -> Column:
    """Remove surrounding Unicode white space; null stays null, blank becomes empty."""
    return F.btrim(_c(col), F.lit(_SPACE_CHARS))


def fold_case(col, mode: str = "lower") -> Column:
    """Lower- or upper-case text."""
    return F.lower(_c(col)) if mode == "lower" else F.upper(_c(col))


def parse_timestamp(col) -> Column:
    """ISO-style date or date-time text to ``timestamp_ntz``; anything else is null.

    A date alone gives midnight.  Impossible dates such as 2150-02-30 are null.
    """
    c = _c(col)
    return F.when(c.rlike(_ISO_DATETIME), c.try_cast("timestamp_ntz"))


def parse_number(col) -> Column:
    """Plain decimal text to double; '5,2', '>1000', 'nan', '5d' and blanks give null."""
    c = strip_text(col)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def normalize_id(col) -> Column:
    """A number or numeric text to a long, truncating ('123.0' gives 123); junk gives null.

    Goes through a wide decimal, so ids beyond 2^53 stay exact.  A column of
    doubles may have an exponent in its text (2.9600294E7), other text not.
    """
    c = _c(col)
    text = strip_text(c.cast("string"))
    return F.when(text.rlike(_PLAIN_DECIMAL) | F.typeof(c).isin("double", "float"),
                  text.try_cast("decimal(38,18)").try_cast("long"))


def strict_integer(col) -> Column:
    """Text made only of an optional minus sign and digits (after stripping) to a long."""
    text = strip_text(_c(col).cast("string"))
    return F.when(text.rlike(r"^-?\d+$"), text.try_cast("long"))


def iso_seconds(col) -> Column:
    """A timestamp as 'yyyy-MM-ddTHH:mm:ss' (fraction cut); null stays null."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss")


def comparable_timestamp(col) -> Column:
    """Date-time text to 'yyyy-MM-ddTHH:mm:ss' for comparison at second precision.

    The fraction is cut at the first '.', and a zone suffix ('Z', '+05:30')
    is dropped without converting the wall-clock time.  Unparseable is null.
    """
    text = strip_text(_c(col))
    no_frac = F.substring_index(text, ".", 1)
    no_zone = F.regexp_replace(no_frac, _ZONE_SUFFIX, "$1")
    return iso_seconds(parse_timestamp(no_zone))


def number_text(col) -> Column:
    """A double as Python prints it: shortest round-trip digits, '.0' on whole values.

    The digits are the shortest of the 15-, 16- and 17-significant-digit
    renderings that reads back as the same double (Python's rule).  They are
    then laid out plain (330.0, 0.0001) or, below 1e-4 and from 1e16, in
    exponent form with a signed two-digit exponent (1e-05, 1e+16).
    """
    x = _c(col).cast("double")
    fixed = [F.format_string(f"%.{p}e", x) for p in (14, 15)]
    digits = (F.when(fixed[0].try_cast("double") == x, fixed[0])
              .when(fixed[1].try_cast("double") == x, fixed[1])
              .otherwise(F.format_string("%.16e", x)))
    mant = F.regexp_replace(F.substring_index(digits, "e", 1), r"\.?0+$", "")
    sci = F.concat(mant, F.lit("e"), F.substring_index(digits, "e", -1))
    plain = F.rtrim(digits.try_cast("decimal(38,22)").cast("string"), F.lit("0"))
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    ax = F.abs(x)
    s = x.cast("string")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x) | (ax == float("inf")), F.lower(F.regexp_replace(s, "inity", "")))
            .when(x == 0, F.when(s.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
            .when((ax >= 1e16) | (ax < 1e-4), sci)
            .otherwise(plain))


def _present(col) -> Column:
    c = _c(col)
    return c.isNotNull() & (c != "")


def lab_test_name(item_id) -> Column:
    """'Lab Item <id>'."""
    return F.concat(F.lit("Lab Item "), _c(item_id).cast("string"))


def expected_lab_value(valuenum, unit, value) -> Column:
    """'<valuenum> <unit>' (just the number without a unit), else non-empty value, else null."""
    num = number_text(valuenum)
    with_unit = F.when(_present(unit), F.concat(num, F.lit(" "), _c(unit))).otherwise(num)
    return F.when(_c(valuenum).isNotNull(), with_unit).when(_present(value), _c(value))


def lab_conclusion(valuenum, value, unit, ref_lower, ref_upper, flag) -> Column:
    """The conclusion text of a lab event, parts joined by ' | '; no parts gives null.

    Parts: the result (see :func:`expected_lab_value`); 'ref: <lo>–<hi> <unit>'
    when both bounds exist (en dash U+2013); 'flag: <lower-cased flag>' unless
    the flag is null, empty or 'nan'.  Zero counts as present.
    """
    result = expected_lab_value(valuenum, unit, value)
    bounds = F.concat(F.lit("ref: "), number_text(ref_lower), F.lit("–"), number_text(ref_upper))
    ref = F.when(_c(ref_lower).isNotNull() & _c(ref_upper).isNotNull(),
                 F.when(_present(unit), F.concat(bounds, F.lit(" "), _c(unit))).otherwise(bounds))
    flag_text = F.lower(strip_text(flag))
    flag_part = F.when(_present(flag_text) & (flag_text != "nan"), F.concat(F.lit("flag: "), flag_text))
    return F.nullif(F.concat_ws(" | ", result, ref, flag_part), F.lit(""))


def medication_timing(per_day) -> Column:
    """'<n> dose(s) per 24h', or 'R1' without a frequency."""
    return F.coalesce(F.concat(number_text(per_day), F.lit(" dose(s) per 24h")), F.lit("R1"))


def medication_directions(dose, unit, route, per_day) -> Column:
    """Present parts of '<dose> <unit> <route>', then ' | <n> dose(s) per 24h' if known."""
    base = F.concat_ws(" ", number_text(dose), F.nullif(_c(unit), F.lit("")),
                       F.nullif(_c(route), F.lit("")))
    freq = F.concat(number_text(per_day), F.lit(" dose(s) per 24h"))
    return F.when(_c(per_day).isNotNull(), F.concat(base, F.lit(" | "), freq)).otherwise(base)


def leading_number(col) -> Column:
    """The first white-space separated token of text read as a number, else null."""
    token = F.regexp_extract(_c(col), _LEADING_FLOAT, 1)
    return F.when(token != "", token.try_cast("double"))


def value_matches(expected, conclusion, tol: float = 1e-6) -> Column:
    """Does a stored conclusion carry the expected lab value?

    In order: an empty conclusion is false; a blank expected value is true; a
    case-blind substring is true; otherwise the first tokens of both must be
    numbers within ``tol`` and expected's second token, if any, must occur in
    the conclusion (case-blind).
    """
    exp = strip_text(expected)
    con = strip_text(conclusion)
    exp_tokens = F.split(exp, r"\s+")
    first_exp = F.get(exp_tokens, 0)
    second_exp = F.lower(F.get(exp_tokens, 1))
    exp_num = F.when(first_exp.rlike(_FLOAT_TEXT), first_exp.try_cast("double"))
    con_first = F.get(F.split(con, r"\s+"), 0)
    con_num = F.when(con_first.rlike(_FLOAT_TEXT), con_first.try_cast("double"))
    unit_ok = second_exp.isNull() | (second_exp == "") | F.lower(con).contains(second_exp)
    numeric = (exp_num.isNotNull() & con_num.isNotNull()
               & (F.abs(exp_num - con_num) <= F.lit(tol)) & unit_ok)
    return (F.when(con.isNull() | (con == ""), F.lit(False))
            .when(exp.isNull() | (exp == ""), F.lit(True))
            .when(F.lower(con).contains(F.lower(exp)), F.lit(True))
            .otherwise(F.coalesce(numeric, F.lit(False))))


def parse_lab_item_id(test_name) -> Column:
    """The last white-space separated token of a test name as an integer, else null."""
    tokens = F.split(strip_text(test_name), r"\s+")
    last = F.get(tokens, F.size(tokens) - 1)
    return strict_integer(last)

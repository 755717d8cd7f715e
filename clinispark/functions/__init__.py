"""Column functions: text cleaning, parsing, number text and document texts."""

from clinispark.functions.scalars import (
    comparable_timestamp,
    expected_lab_value,
    fold_case,
    iso_seconds,
    lab_conclusion,
    lab_test_name,
    leading_number,
    medication_directions,
    medication_timing,
    normalize_id,
    number_text,
    parse_lab_item_id,
    parse_number,
    parse_timestamp,
    strict_integer,
    strip_text,
    value_matches,
)

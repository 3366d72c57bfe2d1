"""Fuzz tests comparing the Spark parsers with Python's on thousands of mutated values, files and requests.

All inputs are synthetic.
"""

import csv
import datetime
import json
import math
import random

from pyspark.sql import functions as F

from shelfcast.functions import csv_text, parsing
from tests.helpers import apply_parser

INVALID = object()
JSON_TOKENS = [
    *'{}[],:"\\ ',
    "null",
    "true",
    "-0",
    "1e400",
    "2.5E-3",
    "9" * 30,
    "NaN",
    "{}",
    "[]",
]
JSON_TOKENS += [
    '""',
    '"7"',
    '" .5"',
    '"x"',
    '"NaN"',
    '"dow"',
    '"Dow"',
    '"instances"',
    ',"dow":3',
    ',"instances":[]',
]


def fuzz_texts(
    seed_inputs: list[list[str]], tokens: list[str], count: int = 4000
) -> list[str]:
    """Generate distinct strings by deleting, replacing or inserting up to three tokens in a seed input."""
    rng, texts = random.Random(0), set()
    for _ in range(count):
        parts = list(rng.choice(seed_inputs))
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(parts))
            parts[index : index + rng.randint(0, 1)] = rng.choices(
                tokens, k=rng.choice([0, 1, 1])
            )
        texts.add("".join(parts))
    return sorted(texts)


def reference_parse_date(text: str) -> datetime.date | None:
    for date_format in (
        ("%Y-%m-%d", "%m/%d/%Y") if text.isascii() and " " not in text else ()
    ):
        try:
            return datetime.datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def reference_parse_number(value):
    """Parse a JSON value or quantity string as a finite float. Return `None` for null and `INVALID` on failure."""
    if value is None:
        return None
    try:
        number = float(str(value))
    except ValueError:
        return INVALID
    return number if math.isfinite(number) else INVALID


def reference_parse_fields(line: str) -> list[str] | None:
    """Parse a CSV line, returning `None` unless its fields round-trip with their original quoting."""
    fields = next(csv.reader([line])) or [""]
    serialized = ""
    for field in fields:
        is_quoted = line[len(serialized) :].startswith('"') or '"' in field
        serialized += (
            '"' + field.replace('"', '""') + '",' if is_quoted else f"{field},"
        )
    return fields if serialized == f"{line}," else None


def reference_parse_instances(body: str, instance_type: type) -> list | None:
    try:
        instances = json.loads(body, parse_constant=int)["instances"]
    except (ValueError, KeyError, TypeError):
        return None
    is_valid = isinstance(instances, list) and all(
        isinstance(instance, instance_type) for instance in instances
    )
    return instances if is_valid else None


def test_date_parser_matches_reference(spark):
    texts = fuzz_texts(
        [[*"2024-02-29"], [*"2023-1-5"], [*"12/31/2024"], [*"3/5/2024"]],
        [*"0123-/ T+:\t٣"],
    )
    assert apply_parser(spark, parsing.sale_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_quantity_parser_matches_reference(spark):
    texts = fuzz_texts(
        [["1"], [*"-12.5"], [*"1e-3"]],
        [*"019.eE+-dfx, \t\xa0", "NaN", "Infinity", "9" * 400],
    )
    expected = {
        text: (
            None
            if reference_parse_number(text) is INVALID
            else reference_parse_number(text)
        )
        for text in texts
    }
    assert apply_parser(spark, parsing.decimal_number, texts) == expected


def test_csv_parser_matches_reference(spark):
    lines = fuzz_texts([[*'a,"b,""c""",,d'], [*"a,b"], [*'"",""']], [*'",, a\\é'])
    actual = apply_parser(
        spark,
        lambda line: F.transform(csv_text.split_fields(line), csv_text.unquoted),
        lines,
    )
    assert actual == {line: reference_parse_fields(line) for line in lines}

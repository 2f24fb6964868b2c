"""Which checkout metadata counts as a JSON object, and how its numbers are read."""

from __future__ import annotations

import pytest

from revspan.functions import metadata

# Made up for the test, broken on purpose.
CASES = [
    ('{"exchange_rate": 1.5}', True, 1.5),
    (' {"exchange_rate": "1.5"}\n', True, 1.5),
    ('{"exchange_rate": 1e-4}', True, 0.0001),
    ('{"exchange_rate": "1e-4"}', True, None),
    ('{"exchange_rate": 1.5} trailing', False, None),
    ('{"exchange_rate": 1.5}{"a": 1}', False, None),
    ('{"exchange_rate": 1.5}, {"a": 1}', False, None),
    ('{"exchange_rate": 1.5}]', False, None),
    ('{"exchange_rate": 1.5}}', False, None),
    ('{"exchange_rate": 1.5, "exchange_rate": 2}', False, None),
    ('{"exchange_rate": 1.5},"end"', False, None),
    ('{"exchange_rate": 1.5},"end",null', False, None),
    ("[1]", False, None),
    (None, False, None),
]


@pytest.mark.parametrize("text, valid, rate", CASES)
def test_metadata(spark, text, valid, rate):
    parsed = metadata.parsed("t")
    row = spark.createDataFrame([(text,)], "t string").select(metadata.is_valid(parsed), metadata.exchange_rate(parsed)).first()
    assert (row[0], None if row[1] is None else float(row[1])) == (valid, rate)

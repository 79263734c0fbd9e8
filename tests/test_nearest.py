"""Nearest known keys on codes made up for the tests."""

from modelpoints.operators.nearest import nearest_keys
from table_helpers import assert_same_rows


def test_missing_keys_meet_their_nearest_known_keys(spark):
    known = [("p", k) for k in ("RU3|R1LD", "RU4|R1LD", "RU5|HI01", "RU5|HI01", "AG", "", None)] + [("q", "CM01X2")]
    missing = ["RU1|R1LD", "RU5|H01", "RU5|IH01", "CM01", "AX", "ZZ", "", "x" * 500, None]
    got = nearest_keys(
        spark.createDataFrame([("p", k, i) for i, k in enumerate(missing)] + [("q", "CM01", 9)], "lookup string, key string, rows int"),
        spark.createDataFrame(known, "lookup string, key string"),
    )
    expected = [
        ("p", "RU1|R1LD", 0, "RU3|R1LD", 1), ("p", "RU1|R1LD", 0, "RU4|R1LD", 1), ("p", "RU5|H01", 1, "RU5|HI01", 1),
        ("p", "RU5|IH01", 2, "RU5|HI01", 2), ("p", "CM01", 3, None, None), ("p", "AX", 4, "AG", 1), ("p", "ZZ", 5, None, None),
        ("p", "", 6, "", 0), ("p", "x" * 500, 7, None, None), ("p", None, 8, None, None), ("q", "CM01", 9, "CM01X2", 2),
    ]
    assert_same_rows(got.collect(), expected)

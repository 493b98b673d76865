"""Compare string parsing expressions with Python's parsers on synthetic malformed input."""

from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql.functions import col, concat, lit

from adwinnow.functions.parsing import is_on_or_before, parse_timestamp
from adwinnow.functions.sql_text import quoted
from adwinnow.functions.text import strip
from tests.support import session_options, values


def test_strings_round_trip_through_sql_quoting(spark):
    texts = [
        "",
        "it's",
        "''",
        "\\",
        "\\'",
        r"\zA\%",
        "${env:HOME}",
        "a\n\t\U0001f600",
        "--;",
    ]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = spark.createDataFrame(
        [(chr(code),) for code in range(0x3100)], "text string"
    )
    stripped = values(
        characters.filter(strip(concat("text", lit("x"), "text")) == "x"), "text"
    )
    assert stripped == values(
        characters.filter(col("text").rlike(r"\p{IsWhite_Space}")), "text"
    )


def test_timestamp_parsing_around_cutoff_date(spark):
    days = [
        "2024-02-27",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
        "2023-02-29",
    ]
    times = ["T00:00:00", " 06:00:00.5", "T23:59:59.999999", "T12:60:00"]
    offsets = ["", "Z", "+00:01", "-0001", "+18:00", "-1800"]
    texts = days + ["".join(parts) for parts in product(days, times, offsets)]
    cutoff_date = date(2024, 2, 29)

    def compute_expected(text):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None, None
        timestamp = (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
        return timestamp, timestamp.date() <= cutoff_date

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    with session_options(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = df.selectExpr(
            parse_timestamp("text"), is_on_or_before("text", cutoff_date)
        ).collect()
    assert actual == list(map(compute_expected, texts))

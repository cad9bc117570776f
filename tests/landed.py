"""Small landed objects built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import LINES_SCHEMA

HEADER = (
    "callsign,number,icao24,registration,typecode,origin,destination,firstseen,lastseen,day,"
    "latitude_1,longitude_1,altitude_1,latitude_2,longitude_2,altitude_2"
)

BATCH_1 = "\n".join(
    [
        HEADER,
        "AAA1,A1,a00001,R-1,T1,KAAA,KBBB,2019-01-01 00:10:00+00:00,2019-01-01 02:00:00+00:00,"
        "2019-01-01 00:00:00+00:00,10.5,-20.25,0.0,11.5,-21.25,304.8",
        "AAA2,,A00001,,,KBBB,,2019-01-01 03:00:00+00:00,2019-01-01 05:00:00+00:00,2019-01-01 00:00:00+00:00,,,,,,",
        '"B,""2""",,b00002,,T2,,"",2019-01-02 01:00:00.750+00:00,2019-01-02 09:30:00+02:00,'
        "2019-01-02 00:00:00+00:00,1e1,0,-15.24,,,",
        "CCC3,,,,,KAAA,KCCC,2019-01-02 06:00:00+00:00,2019-01-02 08:00:00+00:00,2019-01-02 00:00:00+00:00,,,,,,",
        "DDD4,,\\N,,,KAAA,\\N,2019-01-01 06:00:00+00:00,2019-01-01 07:00:00+00:00,2019-01-01 00:00:00+00:00,,,,,,",
    ]
) + "\n"

BATCH_2 = "\n".join(
    [
        HEADER,
        "EEE5,,c00003,,,KAAA,kccc,2019-01-03 01:00:00+00:00,2019-01-03 02:00:00+00:00,2019-01-03 00:00:00+00:00,,,,,,",
        "FFF6,,b00002,,,KAAA,KCCC,2018-12-31 01:00:00+00:00,2018-12-31 02:00:00+00:00,2018-12-31 00:00:00+00:00,,,,,,",
    ]
) + "\n"

BAD = "\n".join(
    [
        HEADER,
        "OK,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04,,,,,,",
        "NOTIME,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,,2019-01-04,,,,,,",
        "BADDAY,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-02-30,,,,,,",
        "LONG,,d00004,,,KAAA,KBBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04,,,,,,",
        "BADNUM,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04,abc,,,,,",
        "NAN,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04,NaN,,,,,",
        "Y2039,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2039-01-04 02:00:00,2019-01-04,,,,,,",
        "SHORT,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04",
        "EXTRA,,d00004,,,KAAA,KBBB,2019-01-04 01:00:00,2019-01-04 02:00:00,2019-01-04,,,,,,,x",
    ]
) + "\n"

EMPTY = HEADER + "\n"


def file_lines(content: str) -> list[str]:
    """The lines of a file's text, as the landing reader splits it."""
    body = content[:-1] if content.endswith("\n") else content
    return body.split("\n") if body else []


def lines_of(spark: SparkSession, objects: dict[str, str]) -> DataFrame:
    """Landed lines (uri, line_no, text) of the given objects, uri -> file text."""
    rows = [
        (uri, i, text)
        for uri, content in objects.items()
        for i, text in enumerate(file_lines(content), start=1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)

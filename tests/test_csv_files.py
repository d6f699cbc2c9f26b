"""One CSV file read by many tasks equals the same file read by one."""

import random

import pytest
from pyspark.sql import types as T

from riffle.sources.csv_files import read_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("x", T.DoubleType())])


def quoted(text):
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_fields_across_parts(spark, tmp_path, end):
    draw = random.Random(8)
    parts = ["plain", " space ", 'say "hi"', "a,b", "\n", "\n\n", "two\r\nlines", '"', "back\\slash", "é🎵", "0123", 'x\n"y",\n']
    rows = [(i, *("".join(draw.choices(parts, k=draw.randint(0, 4))) for _ in range(2)), draw.choice([None, 0.5, 1e-7])) for i in range(1500)]
    for name, some in [("one.csv", rows[:1400]), ("two.csv", rows[1400:]), ("none.csv", [])]:
        records = [",".join(["" if v is None else quoted(str(v)) for v in row]) for row in some]
        (tmp_path / name).write_bytes((end.join([",a,b,x", *records]) + end * (name == "one.csv")).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = read_csv(spark, str(tmp_path), SCHEMA, part_rows=50).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found)) == [(i, a or None, b or None, x) for i, a, b, x in rows]

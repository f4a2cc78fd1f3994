"""Extra columns with the names of helpers keep their values, and shared folders are found under any of their names."""

from __future__ import annotations

import pytest

from playlog.llm import mixing, secrets, warc


def test_extra_columns_keep_their_values(spark):
    # A made-up credential.
    rows = [(1, "password = hunter2hunter2", "a", "x", 7, 0.5), (2, "nothing here", "a", None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, found string, size int, score double")
    clean = secrets.redact(df)
    assert clean.columns == df.columns
    kept = [tuple(r)[2:] for r in clean.orderBy("doc_id").collect()]
    assert kept == [r[2:] for r in rows]
    assert clean.where("doc_id = 1").first().text == "[assign]"
    mixed = mixing.mix(df)
    assert {tuple(r)[3:] for r in mixed.collect()} <= {r[3:] for r in rows}


@pytest.mark.parametrize(
    ("named", "plain"),
    [("s3a://bucket/a b", "s3://bucket/a b"), ("s3n://bucket/a", "s3://bucket/a"), ("dbfs:/tmp/a", "/dbfs/tmp/a"), ("file:///tmp/a", "/tmp/a"), ("/tmp/s3a://", "/tmp/s3a://"), ("hdfs://name/a", "hdfs://name/a")],
)
def test_folders_as_spark_names_them(named, plain):
    assert warc.plain_uri(named) == plain

"""Loading folders of JSON files into tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from marquee.sources.files import write_files


def test_files_are_replaced_whole(spark, tmp_path):
    lines = spark.createDataFrame([("a/b c.json", i, f"line {i}") for i in range(50)] + [("d.txt", 0, "ä")],
                                  "file string, n int, value string")
    assert write_files(lines.repartition(7), str(tmp_path), ["n"]) == ["a/b c.json", "d.txt"]
    assert (tmp_path / "a" / "b c.json").read_text() == "".join(f"line {i}\n" for i in range(50))
    failing = lines.withColumn("value", F.when(F.col("n") < 40, "new").otherwise(F.raise_error(F.lit("made-up failure"))))
    try:
        write_files(failing, str(tmp_path), ["n"])
    except Exception as error:
        assert "made-up failure" in str(error)
    assert (tmp_path / "a" / "b c.json").read_text().startswith("line 0\n")
    write_files(lines.where("n = 0"), str(tmp_path))
    assert (tmp_path / "a" / "b c.json").read_text() == "line 0\n"

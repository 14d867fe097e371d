"""Results that a session stores once."""

from __future__ import annotations

from custodia.storage import stored_once


def test_a_stored_result_is_built_again_when_its_files_change(spark, tmp_path):
    path, built = str(tmp_path / "numbers"), []

    def total():
        numbers = spark.read.parquet(path)
        return stored_once(numbers, "total", lambda: built.append(1) or numbers.groupBy().sum("id")).first()[0]

    spark.range(5).write.parquet(path)
    assert (total(), total(), len(built)) == (10, 10, 1)
    spark.range(3).write.mode("append").parquet(path)
    assert (total(), len(built)) == (13, 2)
    spark.range(4).write.mode("overwrite").parquet(path)
    assert (total(), len(built)) == (6, 3)

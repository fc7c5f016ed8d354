"""Deliveries as text files: made-up records with every kind of trouble."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cohortlens.sources.text import RAW_RECORD, read_text_delivery

SCHEMA = (
    T.StructType().add("id", T.LongType()).add("name", T.StringType()).add("price", T.DecimalType(5, 2)).add("day", T.DateType()).add("n", T.IntegerType())
)


def test_good_records_load_and_broken_ones_are_set_aside(spark, tmp_path):
    good = ['2.50,"Müller, ""Ana""",1,,2024-02-29,7', '2.5,"two\nlines ",2,x,,', ',"",3,,,', ", ,4,,,", ", é ,5,,,", ", é ,5,,,"]
    broken = [
        "n/a,a,6,,,", ",a,7,,2025-02-30,", ",a,8,,,1.5", ",a", ",a,9,,,,", ",a,,,,x", '"",a,10,,,', "1000000,a,11,,,",
        ",a,12,,2024-1,",
    ]
    path = tmp_path / "sheet.csv"
    path.write_text("\n".join(["price,name,id,note,day,n", *good, *broken]) + "\n", encoding="utf-8")
    loaded, aside = read_text_delivery(spark, str(path), SCHEMA)
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted([
        (1, 'Müller, "Ana"', Decimal("2.50"), dt.date(2024, 2, 29), 7), (2, "two\nlines ", Decimal("2.50"), None, None),
        (3, "", None, None, None), (4, " ", None, None, None), (5, " é ", None, None, None), (5, " é ", None, None, None),
    ], key=str)
    assert sorted(r[RAW_RECORD] for r in aside.collect()) == sorted(broken)
    assert loaded.count() == len(good) and loaded.select("id").distinct().count() == 5 and aside.count() == len(broken)


def test_missing_columns_and_files_without_records(spark, tmp_path):
    (tmp_path / "short.csv").write_text("id,name\n1,a\n")
    with pytest.raises(ValueError, match="price, day, n"):
        read_text_delivery(spark, str(tmp_path / "short.csv"), SCHEMA)
    (tmp_path / "empty.csv").write_text("id,name,price,day,n\n")
    assert [df.count() for df in read_text_delivery(spark, str(tmp_path / "empty.csv"), SCHEMA)] == [0, 0]

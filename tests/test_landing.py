import datetime as dt

import pytest

from dimstack.sources import landing as L

# Made-up landing files for the tests: quoted commas, doubled quotes, a
# quoted line break, a blank field, a header-only file and reordered headers.
FILE_A = 'id,name,amount\n1,"Doe, Jane",10.5\n2,"say ""hi""",\n3,"two\nlines",7\n'
FILE_B = "name,id,amount,extra\nZed,4,1,x\n"
FILE_EMPTY = "id,name,amount\n"


def files(spark, items):
    return spark.createDataFrame(
        [(p, dt.datetime(2026, 6, 3), c) for p, c in items], "path string, modified_at timestamp_ntz, content string"
    )


def test_header_driven_parse(spark):
    df = files(spark, [("landing/2026/06/03/transactions-0.csv", FILE_A), ("landing/2026/06/03/transactions-1.csv", FILE_B),
                       ("landing/2026/06/03/transactions-2.csv", FILE_EMPTY)])
    out = L.read_landing(df, type_overrides={"amount": "decimal(18,4)"})
    assert out.columns == ["id", "name", "amount", "extra", "source_file"]
    rows = sorted((r.id, r.name, None if r.amount is None else float(r.amount), r.extra) for r in out.collect())
    assert rows == [("1", "Doe, Jane", 10.5, None), ("2", 'say "hi"', None, None), ("3", "two\nlines", 7.0, None), ("4", "Zed", 1.0, "x")]


def test_malformed_record_and_bad_amount_fail(spark):
    bad = files(spark, [("landing/2026/06/03/transactions-9.csv", "id,name,amount\n1,a\n")])
    with pytest.raises(Exception, match="fields"):
        L.read_landing(bad, columns=["id"]).collect()
    bad_amount = files(spark, [("landing/2026/06/03/transactions-9.csv", "id,name,amount\n1,a,ten\n")])
    with pytest.raises(Exception):
        L.read_landing(bad_amount, columns=["id", "amount"], type_overrides={"amount": "decimal(18,4)"}).collect()


def test_conform_to_contract_picks_and_fails(spark):
    df = files(spark, [("landing/2026/06/03/transactions-1.csv", FILE_B)])
    out = L.conform_to_contract(df, ["id", "amount"], {"amount": "decimal(18,4)"})
    assert out.columns == ["id", "amount"] and out.count() == 1
    with pytest.raises(Exception, match="lacks a contract column"):
        L.conform_to_contract(df, ["id", "missing"], {}).collect()


def test_entity_and_day_of_path(spark):
    from pyspark.sql import functions as F

    df = files(spark, [("landing/2026/06/03/customers-000-0001.csv", FILE_A), ("landing/2026/06/02/branches.csv", FILE_A)])
    got = sorted((r.e, r.d) for r in df.select(L.entity_of(F.col("path")).alias("e"), L.day_of(F.col("path")).alias("d")).collect())
    assert got == [("branches", dt.date(2026, 6, 2)), ("customers", dt.date(2026, 6, 3))]


def test_skip_loaded_by_path_not_content(spark):
    from dimstack.sources.raw import skip_loaded_files

    df = files(spark, [("landing/2026/06/03/transactions-0.csv", "changed"), ("landing/2026/06/03/transactions-1.csv", FILE_B)])
    raw = spark.createDataFrame([("landing/2026/06/03/transactions-0.csv",)], "source_file string")
    assert [r.path for r in skip_loaded_files(df, {"transactions": raw}).collect()] == ["landing/2026/06/03/transactions-1.csv"]


def test_write_landing_round_trip_and_refuses_overwrite(spark, tmp_path):
    from pyspark.sql import functions as F

    rows = [("1", "Doe, Jane", dt.datetime(2026, 6, 2, 1)), ("2", 'q"uote\nbreak', dt.datetime(2026, 6, 3, 1)), ("3", None, dt.datetime(2026, 6, 3, 2))]
    df = spark.createDataFrame(rows, "id string, name string, ingestion_ts timestamp_ntz")
    root = str(tmp_path / "out")
    counts = {r.landing_day: r.records for r in L.write_landing(df, root, "transactions", F.to_date("ingestion_ts"), ["id", "name"]).collect()}
    assert counts == {dt.date(2026, 6, 2): 1, dt.date(2026, 6, 3): 2}
    back = L.read_landing(L.read_landing_dir(spark, root))
    assert sorted((r.id, r.name) for r in back.collect()) == sorted([(a, b) for a, b, _ in rows], key=lambda t: t[0])
    with pytest.raises(FileExistsError):
        L.write_landing(df, root, "transactions", F.to_date("ingestion_ts"), ["id", "name"])

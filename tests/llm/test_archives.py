"""The range coder, and WARC files, on data made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimstack.llm import range_coder
from dimstack.llm.warc import audit_replicas, read_warc, write_warc


@pytest.mark.parametrize("ids", [[], [7], [5] * 9000, list(range(300)) * 40, [50_256, 0] * 3])
def test_coder_round_trip(ids):
    assert range_coder.decode(range_coder.encode(np.array(ids, np.int32))).tolist() == ids


def test_blocks_are_independent_and_checked():
    ids = np.random.default_rng(0).integers(0, 50_000, 3 * range_coder.BLOCK - 5)
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded, [1]) == ids[range_coder.BLOCK : 2 * range_coder.BLOCK]).all()
    # Damage made for the test, in the last block.
    broken = coded[:-1000] + bytes([coded[-1000] ^ 1]) + coded[-999:]
    assert (range_coder.decode(broken, [0]) == ids[: range_coder.BLOCK]).all()
    with pytest.raises(ValueError, match="checksum in block 2"):
        range_coder.decode(broken)


def test_archive_round_trip_and_audit(spark, tmp_path):
    pages = [(i, f"http://x/{i} {i}", f"<p>é {i}</p>\r\n\r\n" * (i % 50)) for i in range(300)] + [(300, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    # One page changed for the test, at the same length.
    damaged = table.withColumn("html", F.when(F.col("page_id") == 123, F.overlay("html", F.lit("q"), 2, 1)).otherwise(F.col("html")))
    a, b, c = (str(tmp_path / x) for x in "abc")
    write_warc(table, a)
    write_warc(damaged, b)
    write_warc(table.limit(0), c)
    found = {r.record_id: r for r in read_warc(spark, a).collect()}
    assert all(found[f"<urn:page:{i}>"].payload == (html or "").encode() and found[f"<urn:page:{i}>"].complete for i, _, html in pages)
    assert [(r.record_id, r.damage) for r in audit_replicas(spark, a, b).collect()] == [("<urn:page:123>", "changed")]
    assert audit_replicas(spark, a, a).count() == 0
    assert {r.damage for r in audit_replicas(spark, a, c).collect()} == {"missing"}


def test_compressed_archives_hold_the_same_records(spark, tmp_path):
    table = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>\r\n" * 50) for i in range(200)], "page_id long, url string, html string").coalesce(2)
    # One page changed for the test, at the same length.
    damaged = table.withColumn("html", F.when(F.col("page_id") == 123, F.overlay("html", F.lit("q"), 2, 1)).otherwise(F.col("html")))
    plain, packed, other = (str(tmp_path / x) for x in ("plain", "packed", "other"))
    write_warc(table, plain)
    write_warc(table, packed, compression="gzip")
    write_warc(damaged, other, compression="gzip")
    assert sorted(read_warc(spark, packed).collect()) == sorted(read_warc(spark, plain).collect())
    assert audit_replicas(spark, plain, packed).count() == 0
    assert audit_replicas(spark, packed, other).collect() == audit_replicas(spark, plain, other).collect() != []
    sizes = [sum(f.stat().st_size for f in (tmp_path / x).glob("part-*")) for x in ("plain", "packed")]
    assert sizes[1] < sizes[0] / 2

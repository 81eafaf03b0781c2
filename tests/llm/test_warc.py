import hashlib

from pyspark.sql import functions as F

from colscope.llm import warc


def test_archives_give_back_every_payload_in_chunks(spark, tmp_path):
    large = "<html>" + "é€ text\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a/", large), (5, "http://b/ü x\n", large), (3, None, large), (2, "u", "small"), (4, "u", "small")]
    rows += [(6, "u", None), (7, "u", ""), (None, "u", "no id"), (8, "u", "x" * 65536), (9, "u", "y" * 999), (10, "u", "y" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("holder", F.lit("clash"))
    folder = str(tmp_path)
    warc.write_archives(pages, f"{folder}/archives", archive_bytes=300_000).write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    assert written.agg(F.sum("records")).first()[0] == len(rows)
    chunks = warc.read_chunks(written, chunk_bytes=10_000).collect()
    for page_id, _, html in rows:
        data = (html or "").encode()
        own = sorted((c for c in chunks if c.page_id == page_id), key=lambda c: c.chunk_no)
        revisit = html == large and page_id != 5
        assert own[0].record_type == ("revisit" if revisit else "response") and own[0].refers_to == (5 if revisit else None)
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert b"".join(c.chunk for c in own) == (b"" if revisit else data)
        assert (own[-1].bytes_so_far, own[-1].digest_so_far) == (len(data), hashlib.sha1(data).hexdigest())
        assert all(len(c.chunk) == 10_000 for c in own[:-1])
    assert warc.read_chunks(warc.write_archives(pages.limit(0), f"{folder}/none")).count() == 0

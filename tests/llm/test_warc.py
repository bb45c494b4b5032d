import base64
import gzip
import hashlib
import random
from collections import Counter

from eddy.llm import warc


def test_chunked_round_trip_and_broken_framing():
    for payload in (b"", b"x", b"\r\n" * 9000, bytes(range(256)) * 100):
        framed = warc.chunked(payload)
        assert warc.unchunked(framed) == payload
        assert warc.unchunked(framed[:-5]) is None
    assert warc.unchunked(b"5;name=value\r\nhello\r\n0\r\n\r\n") == b"hello"
    assert warc.unchunked(b"6\r\nhello\r\n0\r\n\r\n") is None


def test_pages_round_trip(spark, tmp_path):
    rng = random.Random(4)
    texts = ["", "WARC/1.1\r\n\r\n", "\r\n\r\n\r\n\r\n", "é" * 3000, "<p>same</p>", None]
    texts += ["".join(rng.choices(["\r\n", "\r", "\n", "a", "é", "\r\n\r\n", "WARC/1.1\r\n"], k=rng.randint(1, 900))) for _ in range(60)]
    rows = [(i, f"http://a/{i} b", t, "extra") for i, t in enumerate(texts)]
    rows += [(100 + i, None, "<p>same</p>", None) for i in range(30)] + [(None, "u", "<p>same</p>", None), (None, "u", "alone", None)]
    rows += [(3, "again", texts[3], None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    path = f"{tmp_path}/archives"
    warc.write_archives(df, path, segment_bytes=1000)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(rows) and all(r.intact for r in got)
    ids = lambda urn: urn and urn.split(":")[2]
    found = Counter((ids(r.record_id), r.payload_digest, r.payload_bytes, r.record_type, ids(r.refers_to)) for r in got)
    wanted = Counter()
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = min((p for p, _, h, _ in rows if (h or "") == (html or "") and p is not None), default=None)
        kind = ("response", None) if page_id == first else ("revisit", str(first))
        wanted[(str(page_id), base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), *kind)] += 1
    assert found == wanted
    for r in got:
        assert (r.payload is None) == (r.record_type == "revisit")
        if r.payload is not None:
            assert warc.digest(bytes(r.payload)) == r.payload_digest


def test_segments_anywhere_and_missing_segments(spark, tmp_path):
    payload = b"0123456789" * 50
    whole = list(warc.response_records("urn:page:1:x", "http://a", payload, 200))
    lost = list(warc.response_records("urn:page:2:x", "http://a", payload, 200))[:-1]
    other = warc.record("warcinfo", b"software: made up for the test", {"WARC-Record-ID": "<urn:info>"})
    for name, records in (("a", [other, whole[2], lost[0]]), ("b", [whole[0], *lost[1:], *whole[3:], whole[1]])):
        with gzip.open(f"{tmp_path}/{name}.warc.gz", "wb") as f:
            f.write(b"".join(r + warc.RECORD_END for r in records))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got["urn:page:1:x"].intact and bytes(got["urn:page:1:x"].payload) == payload
    assert not got["urn:page:2:x"].intact and got["urn:page:2:x"].payload is None
    assert len(got) == 2


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0

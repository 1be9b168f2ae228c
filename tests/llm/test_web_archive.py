"""Archives of small invented pages, written and read back."""

import gzip
import hashlib
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import web_archive
from tessera.llm.web_archive import capture_history, merge_runs, url_key, write_archives


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_merged_runs_are_sorted(runs):
    runs = [[(v, (v, i)) for v in sorted(run)] for i, run in enumerate(runs)]
    assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("HTTPS://www.Shop.Example.org/A?b=1#top") == "org,example,shop)/a?b=1"
    assert url_key("http://example.org") == "org,example)/" and url_key("not a url") == ")not a url"
    assert url_key("http://[broken") == "http://[broken"


def test_pages_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_PAGES", 7)
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 9)
    rng = random.Random(1)
    long = "<p>é\r\n\r\nWARC/1.1\r\n\r\n" + "x" * 100
    pages = [(i, f"http://h{rng.randrange(4)}.example.org/{i % 5}", f"{i} {long}", datetime(2024, 1, rng.randrange(1, 28)))
             for i in range(60)]
    pages += [(100 + i, "http://copy.example.org/", long, datetime(2024, 2, 1)) for i in range(5)]
    pages += [(200, None, None, None), (201, "http://a b\n.example/", "short", None), (202, "u", "short", None), (None, "u", "no id", None)]
    frame = spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, captured_at timestamp, digest string")
    path = write_archives(frame.repartition(3), str(tmp_path / "warc"))
    rows = sorted(capture_history(spark, path).collect(), key=lambda r: (r.range, r.place))
    assert len(rows) == len(pages) and max(r.range for r in rows) > 2
    order = [(r.url_key, r.captured_at, r.page_id or -1) for r in rows]
    assert order == sorted(order)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    for page, _, html, _ in pages:
        data = (html or "").encode()
        revisit = page is not None and 100 < page < 105
        assert got[page] == (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 100) if revisit else ("response", None)))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("part-*"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_empty_table(spark, tmp_path):
    path = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert capture_history(spark, path).count() == 0

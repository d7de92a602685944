import hashlib
import io
import zipfile

import pytest

from vidpulse.llm import web_archive as w
from vidpulse.llm.storage import new_folder

LONG = "<p>é" * 60


@pytest.mark.parametrize("size", [1 << 24, 400])
def test_pages_come_back(spark, monkeypatch, size):
    monkeypatch.setattr(w, "PACKAGE_BYTES", size)
    rows = [(i, f"http://a.example/{i % 9}", f"page {i}" * (i % 40)) for i in range(10, 80)]
    rows += [(5, "http://b.example/x y\r\nWARC-Type: x", LONG), (3, None, LONG), (9, "u", LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "\r\n\r\nx"), (None, "u", LONG), (3, None, LONG)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    path = new_folder(spark, "archives")
    w.write_archives(pages.repartition(3), path)
    index = w.read_index(spark, path)
    found = w.read_records(index).collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers = None if page_id is None or first.get(html, page_id) == page_id else first[html]
        kind = "response" if refers is None else "revisit"
        expected.append((page_id, url, kind, refers, len(payload), hashlib.sha256(payload).hexdigest(), payload if refers is None else b""))
    assert sorted(((*r[:6], bytes(r.payload)) for r in found), key=str) == sorted(expected, key=str)
    one = w.read_records(index.where("page_id = 5")).first()
    assert (one.record_type, one.refers_to) == ("revisit", 3)
    empty = new_folder(spark, "archives")
    w.write_archives(pages.limit(0), empty)
    assert w.read_records(w.read_index(spark, empty)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directories_of_other_writers(monkeypatch, wide):
    if wide:  # the standard library then writes ZIP64 fields for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a.txt", b"first" * 9)
        package.writestr("packed", b"x" * 99, compress_type=zipfile.ZIP_DEFLATED)
        package.writestr("é/b.bin", b"PK\x05\x06 second" * 3)
        package.comment = b"a comment"
    assert (b"PK\x06\x06" in out.getvalue()) == wide
    members = w.stored_members(out)
    assert set(members) == {"a.txt", "é/b.bin"}
    assert {n: out.getvalue()[a : a + s] for n, (a, s) in members.items()} == {"a.txt": b"first" * 9, "é/b.bin": b"PK\x05\x06 second" * 3}
    with pytest.raises(ValueError):
        w.stored_members(io.BytesIO(out.getvalue()[:-30]))

"""Archives written and read again, intact and damaged on purpose."""

import hashlib

from duet.llm import warc


def test_round_trip(spark, tmp_path):
    long, rows = "x" * 200, []
    rows += [(5, "http://a/ b\n", long), (3, "http://c", long), (3, "http://c", long), (9, None, None), (8, "http://d", ""), (7, "u", "é\0\r\n\r\nWARC/1.1\r\n"), (None, "n", long), (1, "v", "short"), (2, "w", "short")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    read = warc.read_archives(spark, path).collect()
    assert len(read) == len(rows) and not any(r.problem for r in read)
    by = {r.record_id.removeprefix("urn:page:"): r for r in read}
    for page, _, html in rows:
        r, payload = by["" if page is None else str(page)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == long and page != 3
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert revisit or bytes(r.payload) == payload


def records(count):
    """Made-up page records."""
    return [warc._record(i, "u", f"page {i} " * 50, "", None, "2025-01-01T00:00:00Z")[:-len(warc._ROW_END)] for i in range(count)]


def test_salvage_after_damage():
    """Damage made up for the test: a flipped byte, a cut member, junk between records."""
    parts = records(6)
    parts[1] = parts[1][:60] + bytes([parts[1][60] ^ 255]) + parts[1][61:]
    parts[3] = parts[3][:100]
    parts.insert(5, b"junk WARC/1.0 junk \x1f\x8b\x08 junk")
    rows = list(warc.salvage(b"".join(parts)))
    assert [r["record_id"][-1] for r in rows if r["record_type"] != "gap"] == ["0", "2", "4", "5"]
    gaps = [(r["offset"], r["size"]) for r in rows if r["record_type"] == "gap"]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts))]
    assert gaps == [(starts[i], len(parts[i])) for i in (1, 3, 5)]


def test_salvage_plain_records():
    """Uncompressed records, one with a wrong length (made up for the test)."""
    plain = [warc._member(memoryview(x), 0)[0] for x in records(4)]
    plain[1] = plain[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    rows = list(warc.salvage(b"".join(plain)))
    assert [r["record_type"] for r in rows] == ["response", "gap", "response", "response"]
    assert rows[1]["size"] == len(plain[1])
    assert list(warc.salvage(b"")) == []


def test_salvage_within_a_member():
    """An archive compressed as a whole; a wrong record, a cut and a flipped byte are made up for the test."""
    plain = [warc._member(memoryview(x), 0)[0] for x in records(300)]
    names = lambda data: [int(r["record_id"].rpartition(":")[2]) for r in warc.salvage(data) if r["record_type"] != "gap"]
    whole = warc._gzip(b"".join(plain))
    assert names(whole) == list(range(300))
    wrong = warc._gzip(b"".join([plain[0], plain[1].replace(b"page 1", b"page 7"), *plain[2:]]))
    assert names(wrong) == [0, *range(2, 300)]
    assert [r["record_type"] for r in warc.salvage(wrong)][1] == "gap"
    at = len(whole) * 3 // 4
    for damaged in (whole[:at], whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1:]):
        found = names(damaged + records(1)[0])
        assert len(found) > 150 and found[:150] == list(range(150)) and found[-1] == 0
        assert any(r["record_type"] == "gap" for r in warc.salvage(damaged))

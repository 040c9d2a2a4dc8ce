"""Revisit resolution; the records are made up for the tests."""

import random

from pyspark.sql import functions as F

from trendmark.llm import warc


def record(kind, name, url, second, http, body=""):
    return (
        f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: 2025-01-01T00:{second // 60:02}:{second % 60:02}Z\r\n\r\n{http}\r\n\r\n{body}\r\n\r\n"
    )


def test_files_are_split_into_records(spark, tmp_path):
    body = "<p>\r\n\r\nä\n</p>"
    text = "".join(
        "WARC/1.0\r\n" + r
        for r in (
            record("warcinfo", "i", "", 0, "x: y"),
            record("response", "a", "http://WWW.Site.org:80", 1, "HTTP/1.1 200 OK\r\nSet: 1\r\nset: 2\r\nContent-Length: 9", body),
            record("revisit", "b", "https://site.org/#top", 2, "HTTP/1.1 304 Not Modified\r\nContent-Length: 0\r\nAge: 5"),
        )
    )
    (tmp_path / "a.warc").write_bytes(text.encode())
    parsed = warc.parse_records(warc.read_records(spark, str(tmp_path)))
    assert {r.record_id: r.body for r in parsed.collect()} == {"a": body, "b": None}
    (row,) = warc.resolve_revisits(parsed).collect()
    assert (row.record_id, row.full_id, row.status, row.body) == ("b", "a", "resolved", body)
    assert row.headers == {"set": "1, 2", "content-length": "9", "age": "5"}


def test_all_versions_are_read(spark, tmp_path):
    bodies = ["first", "about WARC/1.0\r\nand WARC/1.1", "ends in a break\n", "last"]
    for name, versions in (("old", "0000"), ("new", "1111"), ("mixed", "0110")):
        made = [record("response", f"{name}{i}", "http://a.org/", i, "HTTP/1.1 200 OK", b) for i, b in enumerate(bodies)]
        text = "".join(f"WARC/1.{v}\r\n{r}" for v, r in zip(versions, made, strict=True))
        (tmp_path / f"{name}.warc").write_bytes(text.encode())
    found = {r.record_id: r.body for r in warc.parse_records(warc.read_records(spark, str(tmp_path))).collect()}
    assert found == {f"{name}{i}": b for name in ("old", "new", "mixed") for i, b in enumerate(bodies)}


def test_records_end_where_their_length_says(spark, tmp_path):
    bodies = ["a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb\r\n".encode(), "caf\u00e9".encode("latin-1"), b"", "\u00e9".encode(), b"cut"]
    for copy in "xy":
        data = b""
        for i, body in enumerate(bodies):
            http = b"HTTP/1.1 200 OK\r\n\r\n" + body
            head = record("response", f"{copy}{i}", "http://a.org/", i, "").split("\r\n\r\n")[0]
            length = len(http) + (5 if body == b"cut" else 0)
            data += f"WARC/1.1\r\n{head}\r\nContent-Length: {length}\r\n\r\n".encode() + http + b"\r\n\r\n"
        (tmp_path / f"{copy}.warc").write_bytes(data)
    rows = warc.parse_records(warc.read_records(spark, str(tmp_path))).collect()
    found = {r.record_id: (r.body, r.full) for r in rows}
    want = [(bodies[0].decode(), True), ("caf\u00e9", True), ("", True), ("\u00e9", True), ("cut", False)]
    assert found == {f"{copy}{i}": w for copy in "xy" for i, w in enumerate(want)}


def test_revisits_by_digest_ignore_validators(spark):
    digest = lambda value, row: f"WARC-Payload-Digest: {value}\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n{row}"
    rows = [
        digest("sha1:A", record("response", "page", "http://a.org/", 1, 'HTTP/1.1 200 OK\r\nETag: "1"', "whole")),
        digest("sha1:A", record("revisit", "same", "http://a.org/", 2, 'HTTP/1.1 200 OK\r\nETag: "2"')),
        digest("sha1:B", record("revisit", "other", "http://a.org/", 3, 'HTTP/1.1 200 OK\r\nETag: "1"')),
    ]
    found = warc.resolve_revisits(warc.parse_records(spark.createDataFrame([(r,) for r in rows], "record string"))).collect()
    assert {r.record_id: (r.status, r.body) for r in found} == {"same": ("resolved", "whole"), "other": ("changed", None)}


def test_revisits_find_the_latest_response(spark):
    rng = random.Random(3)
    rows, full, want = [], {}, {}
    for second in range(900):
        url = rng.choice(["http://hot.net/x?b=2&a=1"] * 8 + [f"http://s{k}.net/" for k in range(40)])
        name = f"{second:04}"
        tag = rng.choice(["v1", "v2", None])
        http = "HTTP/1.1 200 OK" + (f"\r\nETag: \"{tag}\"" if tag else "")
        if rng.random() < 0.2:
            rows.append(record("response", name, url, second, http, f"body {name}"))
            full[url] = (name, tag)
        else:
            rows.append(record("revisit", name, url.replace("b=2&a=1", "a=1&b=2"), second, http))
            old = full.get(url)
            status = "no_response" if not old else "changed" if tag and old[1] and tag != old[1] else "resolved"
            want[name] = (old and old[0], status, f"body {old[0]}" if status == "resolved" else None)
    records = spark.createDataFrame([(r,) for r in [*rows, *rows[:9], None, "", "junk"]], "record string").repartition(3)
    found = warc.resolve_revisits(warc.parse_records(records)).collect()
    assert {r.record_id: (r.full_id, r.status, r.body) for r in found} == want and len(found) == len(want)
    assert {w[1] for w in want.values()} == {"no_response", "changed", "resolved"}


def test_only_full_responses_stand_for_a_page(spark):
    url, page = "http://a.org/", record("response", "page", "http://a.org/", 1, "HTTP/1.1 200 OK", "whole")
    others = ["HTTP/1.1 206 Partial Content", "HTTP/1.1 301 Moved", "HTTP/1.1 503 Busy 200 ", "HTTP/2 404", "no status"]
    rows = [page, *(record("response", f"r{i}", url, 2 + i, http, "other") for i, http in enumerate(others))]
    rows.append("WARC-Truncated: length\r\n" + record("response", "cut", url, 8, "HTTP/1.1 200 OK", "wh"))
    rows += [record("revisit", "v", url, 9, "HTTP/1.1 304 Not Modified"), record("response", "h2", url, 10, "HTTP/2 200", "new")]
    rows += [record("revisit", "w", url, 11, "HTTP/1.1 304 Not Modified"), record("response", "e", "http://b.org/", 1, others[2])]
    rows.append(record("revisit", "x", "http://b.org/", 2, "HTTP/1.1 304 Not Modified"))
    found = warc.resolve_revisits(warc.parse_records(spark.createDataFrame([(r,) for r in rows], "record string"))).collect()
    assert {r.record_id: (r.full_id, r.body) for r in found} == {"v": ("page", "whole"), "w": ("h2", "new"), "x": (None, None)}


def test_no_records(spark):
    none = spark.createDataFrame([], "record string")
    assert warc.resolve_revisits(warc.parse_records(none)).count() == 0


def test_canonical_urls(spark):
    same = ["http://www.A.org/p?b=1&a=2", "HTTPS://a.org:443/p?a=2&b=1#x", "http://u:p@a.org:80/p?b=1&a=2"]
    rows = spark.createDataFrame([(u,) for u in [*same, "http://a.org:8080/p", "mailto:x", None]], "u string")
    found = [r[0] for r in rows.select(warc.canonical_url(F.col("u"))).collect()]
    assert found == ["a.org/p?a=2&b=1"] * 3 + ["a.org:8080/p", "mailto:x", None]

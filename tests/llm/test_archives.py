"""Archive conversion on archives made up for the tests, damaged and compressed ones included."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from modelpoints.llm import archives


def _block():
    columns = b"1 0 Made\nURL IP-address Archive-date Content-type Archive-length\n"
    return b"filedesc://x 0.0.0.0 20080430204825 text/plain %d\n%b\n" % (len(columns), columns)


def _record(number, body):
    content = b"HTTP/1.1 200 OK\r\nX-N: %d\r\nX-Name: caf\xe9 \xc3\xa9\r\n\r\n%b" % (number, body)
    return b"http://a/%d 192.0.2.1 20080430204825 text/html %d\n%b\n" % (number, len(content), content)


def test_conversion_against_brute_force(spark, tmp_path):
    rng = random.Random(4)
    bodies = [rng.randbytes(n) for n in (0, 10, 999, 1000, 3000)]
    pages = {i: rng.choice(bodies) for i in range(60)}
    (tmp_path / "arc").mkdir()
    for part in range(3):
        records = [_block(), *[_record(i, pages[i]) for i in range(part, 60, 3)]]
        if part == 0:  # a header without a length, and a line of another kind
            records[3:3] = [b"http://broken/ 192.0.2.1 20080430204825 text/html none\n", b"noise\n"]
        data = [b"".join(records), b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records))][part]
        (tmp_path / "arc" / f"{part}.arc").write_bytes(data)
    number = archives.http_header(F.col("head"), "X-N").cast("int")
    records = archives.with_warc_fields(archives.read_arc(spark, str(tmp_path / "arc")), order=number)
    archives.write_warc(records, str(tmp_path / "warc"))
    found = {int(r["url"].rsplit("/", 1)[1]): r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    copies = defaultdict(list)
    for i, body in pages.items():
        copies[body].append(i)
    assert set(found) == set(pages)
    for i, body in pages.items():
        last = max(copies[body])
        revisit = len(body) >= 1000 and i != last
        row = found[i]
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (found[last]["record_id"] if revisit else None)
        assert bytes(row["payload"]) == (b"" if revisit else body)
        assert row["digest"] == hashlib.sha1(body).hexdigest()
        assert row["head"].encode(archives.HTTP_CHARSET).endswith(b"X-Name: caf\xe9 \xc3\xa9")
    assert len({r["record_id"] for r in found.values()}) == 60

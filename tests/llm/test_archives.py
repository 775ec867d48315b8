import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from matchlens.llm.archive_records import parse_arc, parse_warc, build_warc_record
from matchlens.llm.archives import convert_arc, read_warc

# The crawl data is synthetic, and some of it is intentionally corrupted.
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Build the records of an ARC file from ``(url, date, body)`` captures."""
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 Test\nURL IP-address Archive-date\n" % version,
    )
    return [
        f"{url} 192.0.2.1 {date} text/html {v2_fields}{len(body)}\n".encode()
        + body
        + b"\n"
        for url, date, body in (file_header, *captures)
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_arc_to_warc_preserves_payload_and_metadata(version):
    payload = (
        b"\n"
        + arc(
            version, ("http://inner.test/", "19990101000000", b"looks like a record")
        )[1]
        + b"\xff\x00"
    )
    content = b"".join(
        arc(version, ("http://a.test/x y/é", "19961104142103", HTTP + payload))
    )
    file_header, page = parse_arc("old.arc", content)
    assert (file_header.record_type, page.payload) == ("warcinfo", payload)

    ((fields, block),) = parse_warc("new.warc", build_warc_record(page))
    assert block == HTTP + payload
    assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields.pop("warc-record-id"))
    assert fields == {
        "warc-type": "response",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.test/x%20y/%C3%A9",
        "warc-ip-address": "192.0.2.1",
        "warc-block-digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "warc-payload-digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "content-type": "application/http;msgtype=response",
        "content-length": str(len(block)),
    }


def test_record_ids_are_deterministic_and_unique():
    content = b"".join(arc(1, *[("dns:a.test", "199611041421", b"192.0.2.1")] * 2))
    first_ids, rerun_ids, other_ids = (
        [record.record_id for record in parse_arc(path, content)]
        for path in ("a", "a", "b")
    )
    assert first_ids == rerun_ids and len({*first_ids, *other_ids}) == 6


def test_parse_arc_keeps_corrupt_records_and_continues():
    file_header, dns, page = arc(
        1,
        ("dns:a.test", "19961399000000", b"x"),
        ("http://a.test/", "199611041421", HTTP + b"body"),
    )
    _, malformed, resource, truncated = parse_arc(
        "a", file_header + b"not a header\n" + dns + page[:-3]
    )
    assert (malformed.record_type, malformed.payload.strip()) == (
        "metadata",
        b"not a header",
    )
    assert (resource.record_type, resource.date) == ("resource", "1970-01-01T00:00:00Z")
    assert (truncated.date, truncated.payload, truncated.is_truncated) == (
        "1996-11-04T14:21:00Z",
        b"bo",
        True,
    )

    gzip_records = list(
        parse_arc(
            "a",
            gzip.compress(file_header) + gzip.compress(dns) + gzip.compress(page)[:-20],
        )
    )
    assert [record.is_truncated for record in gzip_records] == [False, False, True]
    with pytest.raises(ValueError, match="not a complete WARC"):
        list(parse_warc("a", build_warc_record(truncated)[:-10]))


def test_duplicate_payloads_across_files_become_revisit_records(spark, tmp_path):
    large = bytes(range(250)) * 4
    small = b"s" * 999
    huge = b"h" * 17_000_000
    payloads = {
        "a": large,
        "b": large,
        "c": small,
        "d": b"",
        "e": large,
        "f": small,
        "g": huge,
    }
    captures = [
        (f"http://{name}.test/", f"{2009 - age}0101000000", HTTP + payloads[name])
        for age, name in enumerate(payloads)
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(b"".join(arc(1, *captures[:3], captures[0])))
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc(2, *captures[3:])))
    )
    (tmp_path / "arc/empty.arc").touch()

    def convert_and_summarize(**options: object) -> list[tuple]:
        output_dir = convert_arc(
            spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options
        )
        records = read_warc(spark, output_dir).collect()
        name_by_id = {row.record_id: row.url[7] for row in records if row.url}
        pages = [row for row in records if row.record_type != "warcinfo"]
        assert len(records) - len(pages) == 2
        for row in pages:
            assert row.payload_digest == hashlib.sha1(payloads[row.url[7]]).hexdigest()
            assert row.payload == (
                None if row.record_type == "revisit" else payloads[row.url[7]]
            )
        return sorted(row.url[7] + name_by_id.get(row.refers_to, "") for row in pages)

    assert convert_and_summarize() == ["ae", "ae", "be", "c", "d", "e", "f", "g"]
    assert convert_and_summarize(precedence=col("url").contains("//b")) == [
        "ab",
        "ab",
        "b",
        "c",
        "d",
        "eb",
        "f",
        "g",
    ]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        b"".join(arc(2, ("http://a.test/", "20010101000000", HTTP + b"hi")))
    )
    (warc_file,) = Path(
        convert_arc(spark, str(tmp_path / "old.arc"), str(tmp_path))
    ).glob("part*.warc.gz")
    remaining, members = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 2


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert read_warc(
        spark, convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    ).isEmpty()

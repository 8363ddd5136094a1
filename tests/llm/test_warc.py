"""WARC round-trip and payload deduplication tests. All pages are synthetic."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import add_dirty_data
from tests.support import create_df, values
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
HTML = [
    None,
    "",
    "<p>é</p>",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    "<b>\0" * 300_000,
    *["<p>hot</p>"] * 2,
]
URLS = [
    None,
    "",
    "https://example.org/a b?é",
    "https://example.org/\r\nWARC-Type: forged",
]
PAGES = [(50 - i, URLS[i % 4], HTML[i % 7]) for i in range(60)]


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_revisits_resolve_to_first_page_with_same_payload(spark, tmp_path, min_bytes):
    pages_df = add_dirty_data(create_df(spark, PAGE_SCHEMA, PAGES), "page_id")
    assert write_archives(
        pages_df, tmp_path, min_bytes=min_bytes, file_bytes=3000
    ) == len(PAGES)
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                payload,
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    records_df = resolve_revisits(read_archives(spark, tmp_path))
    assert (
        values(
            records_df,
            "page_id",
            "payload",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )

    contents = [gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert b"".join(contents).count(b"<p>hot</p>") == 1


def test_revisit_references_original_and_truncated_file_is_rejected(spark, tmp_path):
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(1, "https://example.org/a b", "same"), (2, None, "same")]
    ).coalesce(1)
    write_archives(pages_df, tmp_path, captured_at=datetime(2024, 3, 1, tzinfo=UTC))
    (file,) = tmp_path.iterdir()
    content = gzip.decompress(file.read_bytes())
    assert {
        b"WARC-Type: revisit",
        b"WARC-Target-URI: urn:page:2",
        b"WARC-Refers-To-Target-URI: https://example.org/a%20b",
        b"WARC-Refers-To-Date: 2024-03-01T00:00:00Z",
    } < set(content.rpartition(b"WARC/1.1")[2].splitlines())

    file.write_bytes(gzip.compress(content[:-20]))
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, tmp_path).collect()

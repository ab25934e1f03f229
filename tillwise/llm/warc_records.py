"""Build, serialize and parse the WARC 1.1 (ISO 28500) records used by the page archive."""

from __future__ import annotations

import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header that holds the page id. The standard allows custom fields.
PAGE_ID_HEADER = "X-Page-Id"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse exactly one complete record, or raise ``ValueError``."""
        header, _, body = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or body[int(fields.get("Content-Length", -1)) :] != b"\r\n\r\n"
        ):
            raise ValueError(f"Not a whole WARC record: {data[:80]!r}")
        return cls(fields, body[:-4])

    def to_bytes(self) -> bytes:
        fields = self.fields | {"Content-Length": str(len(self.block))}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), self.block)

    def page_id(self) -> int | None:
        return (
            int(self.fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in self.fields else None
        )

    def payload(self, expected_digest: str) -> bytes:
        """Return the HTTP response body after verifying it against ``expected_digest`` (``sha256:<hex>``)."""
        payload = self.block.partition(b"\r\n\r\n")[2]
        if f"sha256:{hashlib.sha256(payload).hexdigest()}" != expected_digest:
            raise ValueError(
                f"The payload of {self.fields['WARC-Record-ID']} does not match its digest"
            )
        return payload


class Page(NamedTuple):
    """The page id, URL and payload digest that identify a capture."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self, warc_date: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*self, warc_date))).urn}>"

    def target(self) -> str:
        """Return the URL percent-encoded for a header. A target URI is required, so it defaults to ``about:blank``."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def build_warcinfo_record(warc_date: str) -> Record:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: tillwise\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: Page, payload: bytes, warc_date: str, original: Page | None = None
) -> Record:
    """Build a response record, or a revisit with only the HTTP headers if ``original`` already stores the payload."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page.page_id is not None:
        fields[PAGE_ID_HEADER] = str(page.page_id)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return Record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(warc_date),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
    }
    return Record(fields | revisit_fields, http_headers)

"""Encode and decode WARC 1.1 records (ISO 28500), each stored as a separate gzip member for random access."""

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record_headers(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None,
) -> dict[str, str]:
    """Build the headers for a response record, or for a revisit record if `original` (page id, url) is given."""
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, payload_digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original[1]),
            "WARC-Refers-To-Date": date,
        }
    return headers


def encode_record(
    headers: dict[str, str], payload: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record. Revisits omit the payload but keep the HTTP headers, including its length."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if headers["WARC-Type"] == "response":
        block += payload
    fields = headers | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header_text = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def decode_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its headers and stored payload. Raises ValueError if it is corrupt."""
    try:
        header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"Not a whole gzip member: {error}") from error
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("Not a WARC record of the stated length")
    return headers, body[:length].partition(_BLANK_LINE)[2]


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
    )


def _record_id(
    page_id: int | None, url: str | None, payload_digest: str, date: str
) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {date} {page_id} {payload_digest}').urn}>"

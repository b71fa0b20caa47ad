"""Derivative records of web archives: metadata and plain text made from responses.

Each WARC response yields a metadata record, with the page's title and links and the headers that its
server sent, and a conversion record with the page's text. Both refer to the response by its record
id and keep its address, its date and the digest of what it carried, so a derivative can always be
traced and checked against its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAK = b"\r\n\r\n"
# Parts of a page that hold no text; one that is never closed reaches to the end.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
TAGS = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINKS = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
TEXT_TYPES = re.compile(r"\s*(text/|application/([\w.-]+\+)?(xml|json|xhtml|javascript))")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the fields by lower-case name (repeated ones joined) and what follows them."""
    head, _, rest = block.partition(BREAK)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            key = name.strip().lower()
            fields[key] = f"{fields[key]}, {value.strip()}" if key in fields else value.strip()
    return first, fields, rest


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def inflated(payload: bytes) -> bytes:
    """What can be decompressed of gzip, zlib or bare deflate data, also if they are damaged or cut off."""
    for kind in (47, -15):
        parts, rest = [], payload
        try:
            while rest:
                stream = zlib.decompressobj(kind)
                for i in range(0, len(rest), 4096):
                    parts.append(stream.decompress(rest[i : i + 4096]))
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return b""


def decoded(payload: bytes, fields: dict[str, str]) -> str | None:
    """The payload as text: transfer and content encodings undone as far as they hold, then the charset.

    None if it is no text, such as an image, or has an encoding that is not known.
    """
    kind = fields.get("content-type", "").lower()
    if kind and not TEXT_TYPES.match(kind):
        return None
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    encoding = fields.get("content-encoding", "").lower()
    if "gzip" in encoding or "deflate" in encoding:
        payload = inflated(payload)
    elif encoding not in ("", "identity") or b"\0" in payload[:1024] and "charset" not in kind:
        return None
    named = CHARSET.search(fields.get("content-type", "").encode()) or CHARSET.search(payload[:2048])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """The visible text, a line for each block of the page."""
    text = html.unescape(TAGS.sub("", BLOCKS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def write_record(fields: dict[str, str], block: bytes) -> bytes:
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + BREAK


def derivatives(record: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of a response; nothing for any other record.

    A response that carries no text has a metadata record only.

    Each is (kind, record id, refers to, address, date, payload digest, text, record).
    """
    version, warc, rest = split_headers(record or b"")
    if not version.startswith("WARC/") or warc.get("warc-type") != "response":
        return []
    length = warc.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(BREAK)
    status, fields, payload = split_headers(block) if block.startswith(b"HTTP/") else ("", {}, block)
    source, address, date = (warc.get(x, "") for x in ("warc-record-id", "warc-target-uri", "warc-date"))
    carried = warc.get("warc-payload-digest") or digest(payload)
    page = decoded(payload, fields)
    title = TITLE.search(page or "")
    notes = [("source-block-digest", warc.get("warc-block-digest") or digest(block)), ("source-payload-digest", carried)]
    notes += [("http-status", status)] + [(f"http-header-{name}", value) for name, value in fields.items()]
    notes += [("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    notes += [("outlink", html.unescape(link)) for link in LINKS.findall(page or "")]
    about = "".join(f"{name}: {value}\r\n" for name, value in notes if value)
    made = []
    forms = [("metadata", "application/warc-fields", about)]
    if page is not None:
        forms.append(("conversion", "text/plain; charset=utf-8", page_text(page)))
    for kind, form, text in forms:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {address} {date} {carried} {kind}')}>"
        head = {
            "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source, "WARC-Target-URI": address,
            "WARC-Date": date, "Content-Type": form,
        }
        made.append((kind, name, source, address, date, carried, text, write_record(head, text.encode("utf-8", "replace"))))
    return made


COLUMNS = ("warc_type", "record_id", "refers_to", "target_uri", "warc_date", "payload_digest", "content", "record")


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Two derivative records for every WARC response in a binary column.

    Returns their main fields, their content as text and the complete record as bytes. Record ids
    follow from the source, so a rerun gives the same ones. Records of other types, null and
    unreadable ones yield none; repeated responses each get theirs. A payload that cannot be decoded
    gives an empty text. Other columns are neither read nor returned.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [made for record in batch["record"].iloc[at : at + 500] for made in derivatives(record)]
                yield pd.DataFrame(rows, columns=COLUMNS)

    schema = ", ".join(f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS)
    return records.select(F.col(record_col).cast("binary").alias("record")).mapInPandas(build, schema)

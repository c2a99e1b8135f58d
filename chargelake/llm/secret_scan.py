"""Secret detection in texts, by pattern matching and by decoding candidates and validating their structure."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, lit, struct, when

from chargelake.llm.key_formats import (
    decode_base64,
    decode_hex,
    is_signed_token,
    detect_private_key,
)
from chargelake.llm.texts import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
MIN_VALUE_CHARS = 6
MASK = "<secret>"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    re.I | re.A,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![\w-])(?=(e[\w-]{15,})\.[\w-]*\.([\w-]{40,}))", re.A)

# Every finding contains a match for this pattern, so one linear pass rules out most texts.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[\w+/-]{24}"

# Long keys are line-wrapped, and the line breaks may be escaped as in a JSON string.
_LINE_WRAP = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"

# Text extracted from web pages has spaces in place of line breaks. PEM, OpenSSH and MIME wrap at these widths.
_FLATTENED_LINE = re.compile(
    r"(?<![\w+/-])([\w+/-]{64}|[\w+/-]{70}|[\w+/-]{76}) ", re.A
)
_ARMOR = "-----"


class _Encoding(NamedTuple):
    digit: str
    bits: int
    key_starts: tuple[str, ...]
    decode: Callable[[str], bytes]


# The prefixes are the encoded leading bytes of a DER sequence, an OpenSSH key and an OpenPGP secret key.
_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 6, ("M", "b3Bl", "l", "x"), decode_base64),
    _Encoding(
        "[0-9A-Fa-f]",
        4,
        ("30", "6f70", "6F70", "94", "95", "96", "c5", "C5"),
        decode_hex,
    ),
)

Span = tuple[str, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` in each full text: ``kind``, ``start``, ``end`` and ``confirmed``.

    Three kinds are detected by regex alone, as leftmost non-overlapping matches per kind: ``assign`` (a password,
    secret, token or API key assignment, from the keyword to the end of a value of six or more characters), ``access``
    (a cloud access key id) and ``hex`` (24 or more lowercase hex digits).

    The other kinds are ``confirmed``: a base64 or hex run is reported only if it decodes to a private key with
    consistent nested lengths (``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``openssh_key``,
    ``openpgp_key``), to a token whose header declares its signature algorithm (``signed_token``), or to text that
    contains one of these. A key's line breaks may be escaped, replaced with spaces or removed.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in the order above. Produces one row
    per input row, including duplicates and null ids. A null or empty text has no secrets.
    """
    output_ddl = (
        "secrets array<struct<kind string, start long, end long, confirmed boolean>>"
    )
    return map_texts(docs.select("doc_id", "text"), _scan, output_ddl)


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each span from :func:`find_secrets` with ``mask``, merging overlapping or adjacent spans.

    Preserves all rows, including duplicates, and all other columns. A null text stays null. Requires no shuffle.
    """

    def redact(texts: pa.LargeStringArray) -> dict[str, pa.Array]:
        secrets = _scan(texts)["secrets"]
        masked = [
            _mask_spans(_decode_text(texts[index]), spans, mask)
            for index, spans in enumerate(secrets)
            if spans
        ]
        return {
            "text": pc.replace_with_mask(
                texts, pa.array(map(bool, secrets)), pa.array(masked, texts.type)
            )
        }

    nested_docs = docs.select(
        struct("*").withField("text", left("text", lit(0))).alias("row"), "text"
    )
    redacted_row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("text"))
    )
    return (
        map_texts(nested_docs, redact, "text string")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, masked_end = [], 0
    for _, start, end, _ in spans:
        if start > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*unmasked_parts, text[masked_end:]])


def _decode_text(text: pa.LargeStringScalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _scan(texts: pa.LargeStringArray) -> dict[str, list]:
    secrets: list[list[tuple]] = [[] for _ in range(len(texts))]
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = _decode_text(texts[index])
        spans = [(*span, False) for span in _find_pattern_secrets(text)] + [
            (*span, True) for span in _find_structured_secrets(text)
        ]
        secrets[index] = sorted(spans, key=lambda span: span[1])
    return {"secrets": secrets}


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_VALUE_CHARS
    )
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _find_structured_secrets(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_signed_token(match[1], match[2]):
            yield "signed_token", match.start(), match.end(2)
    # Both replacements preserve offsets. Dashes are valid base64url, so the armor would otherwise merge with its key.
    text = _FLATTENED_LINE.sub("\\1\n", text.replace(_ARMOR, "#" * len(_ARMOR)))
    for encoding in _ENCODINGS:
        line_pattern = re.compile(rf"({encoding.digit}+)(?:{_LINE_WRAP})?")
        for run in re.finditer(
            rf"{encoding.digit}{{32,}}(?:{_LINE_WRAP}{encoding.digit}+)*", text
        ):
            yield from _scan_encoded_lines(
                list(line_pattern.finditer(text, *run.span())), encoding
            )


def _scan_encoded_lines(lines: list[re.Match], encoding: _Encoding) -> Iterator[Span]:
    """Yield the secrets in consecutive encoded lines. A key may start on any line and encodes its own length."""
    encoded = "".join(line[1] for line in lines)
    line_offsets = [0, *accumulate(len(line[1]) for line in lines)]

    # Four characters decode to whole bytes, so a run is decoded at most four times, however many lines may start a key.
    @cache
    def decode_from(start: int) -> bytes:
        return encoding.decode(encoded[start:])

    for line, pos in zip(lines, line_offsets):
        if encoded.startswith(encoding.key_starts, pos):
            if key := detect_private_key(
                memoryview(decode_from(pos % 4))[(pos - pos % 4) * encoding.bits // 8 :]
            ):
                kind, n_bytes = key
                end = pos + (8 * n_bytes + encoding.bits - 1) // encoding.bits
                last_line = bisect_left(line_offsets, end) - 1
                yield kind, line.start(), lines[last_line].start() + end - line_offsets[
                    last_line
                ]
    for kind in sorted(
        {
            kind
            for kind, _, _ in _find_structured_secrets(decode_from(0).decode("latin-1"))
        }
    ):
        yield kind, lines[0].start(), lines[-1].end(1)

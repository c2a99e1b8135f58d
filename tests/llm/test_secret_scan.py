"""Tests for pattern-based and structural secret detection. All keys, tokens and passwords here are synthetic."""

import base64
import json
import random
import re

from chargelake.llm import secret_scan
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

RNG = random.Random(5)


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def ssh_string(content):
    return len(content).to_bytes(4, "big") + content


def digits(data, encode=base64.b64encode):
    return encode(data).decode().rstrip("=")


def wrap_lines(text, line_break="\n"):
    return line_break.join(re.findall(".{1,64}", text))


def make_jwt(algorithm, n_signature_bytes):
    segments = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        RNG.randbytes(n_signature_bytes),
    )
    return ".".join(digits(segment, base64.urlsafe_b64encode) for segment in segments)


DER_INTEGERS = [encode_der(2, RNG.randbytes(65)) for _ in range(8)]
DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(0x30, encode_der(2, b"\0"), *DER_INTEGERS),
    "dsa_key": encode_der(0x30, encode_der(2, b"\0"), *DER_INTEGERS[:5]),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RNG.randbytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, encode_der(4, RNG.randbytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RNG.randbytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + b"".join(map(ssh_string, (b"none", b"none", b"")))
    + (1).to_bytes(4, "big")
    + b"".join(map(ssh_string, (RNG.randbytes(51), RNG.randbytes(136)))),
}


def collect_secrets(spark, texts):
    return [
        row.secrets
        for row in secret_scan.find_secrets(documents(spark, texts)).collect()
    ]


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "01234567",
        "abc",
        "𝔘\n",
    ]
    texts = [
        "".join(RNG.choices(fragments, [1] * 9 + [4, 1, 1], k=RNG.randint(0, 60)))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token : abcdefgh",
        "word " * 300_000 + "passwd=123456",
        "e" * 200_000,
    ]
    actual = [[span[:3] for span in spans] for spans in collect_secrets(spark, texts)]
    assert actual == [reference_pattern_spans(text or "") for text in texts]


def test_keys_and_tokens_are_confirmed_across_encodings(spark):
    signed_token = make_jwt("HS256", 32)
    cases = [
        ("signed_token", text)
        for text in (
            signed_token,
            make_jwt("RS256", 256),
            digits(signed_token.encode()),
        )
    ]
    for kind, key in KEYS.items():
        pem = f"-----BEGIN KEY-----\n{wrap_lines(digits(key))}\n-----END KEY-----".encode()
        encoded_keys = (
            digits(key),
            wrap_lines(digits(key), "\r\n  "),
            wrap_lines(digits(key), "\\n"),
            key.hex(),
            digits(pem),
        )
        cases += [
            (kind, encoded_key) for encoded_key in (*encoded_keys, key.hex().upper())
        ]
    texts = [f"é𝔘 see\n{secret} for more" for _, secret in cases]

    for text, spans, case in zip(
        texts, collect_secrets(spark, texts), cases, strict=True
    ):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans if span.confirmed
        ] == [case]


def test_public_keys_and_malformed_secrets_are_not_confirmed(spark):
    public_key = encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, RNG.randbytes(33)))
    wrong_inner_length = KEYS["ec_key"].replace(b"\x06\x05\x2b", b"\x06\x06\x2b")
    blobs = (
        public_key,
        encode_der(0x30, *DER_INTEGERS[:2]),
        KEYS["rsa_key"][:-3],
        wrong_inner_length,
        b"\x30" + RNG.randbytes(99),
    )
    texts = [
        *map(digits, blobs),
        make_jwt("HS256", 33),
        make_jwt("none", 32),
        make_jwt(["HS256"], 32),
    ]
    assert not any(
        span.confirmed for spans in collect_secrets(spark, texts) for span in spans
    )


def collect_confirmed_secrets(spark, texts):
    return [
        [(span.kind, text[span.start : span.end]) for span in spans if span.confirmed]
        for text, spans in zip(texts, collect_secrets(spark, texts))
    ]


def test_detects_pem_key_without_line_breaks(spark):
    cases = [
        (kind, wrap_lines(digits(key), sep), sep)
        for kind, key in KEYS.items()
        for sep in (" ", "")
    ]
    texts = [
        f"é -----BEGIN PRIVATE KEY-----{sep}{body}{sep}-----END PRIVATE KEY----- more"
        for _, body, sep in cases
    ]
    assert collect_confirmed_secrets(spark, texts) == [
        [(kind, body)] for kind, body, _ in cases
    ]


def test_detects_openpgp_key_including_subkeys(spark):
    def make_mpi(n_bytes):
        return (8 * n_bytes).to_bytes(2, "big") + RNG.randbytes(n_bytes)

    def encode_legacy_packet(tag, body):
        return bytes([0x81 | tag << 2]) + len(body).to_bytes(2, "big") + body

    public_key = b"\x04time\x01" + make_mpi(256) + make_mpi(3)
    secret_key = public_key + b"\0" + make_mpi(256) + b"ok"
    eddsa_key = b"\x04time\x16\x03oid" + make_mpi(33) + b"\xfe" + RNG.randbytes(70)
    valid_keys = [
        encode_legacy_packet(5, secret_key)
        + encode_legacy_packet(13, b"Nobody")
        + encode_legacy_packet(2, RNG.randbytes(90))
        + encode_legacy_packet(7, secret_key),
        b"\xc5" + (len(secret_key) - 192 + (192 << 8)).to_bytes(2, "big") + secret_key,
        b"\xc5\xff" + len(secret_key).to_bytes(4, "big") + secret_key,
        b"\xc5" + bytes([len(eddsa_key)]) + eddsa_key,
        b"\x94" + bytes([len(eddsa_key)]) + eddsa_key,
    ]
    negative_cases = [
        encode_legacy_packet(6, public_key),
        encode_legacy_packet(5, public_key),
        encode_legacy_packet(5, secret_key)[:-1],
        encode_legacy_packet(5, secret_key[1:]),
    ]
    bodies = [wrap_lines(digits(data)) for data in valid_keys + negative_cases]
    actual = collect_confirmed_secrets(
        spark,
        [
            f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{body}\n=AAAA\n"
            for body in bodies
        ],
    )
    assert actual == [[("openpgp_key", body)] for body in bodies[: len(valid_keys)]] + [
        []
    ] * len(negative_cases)


def test_large_keys_are_detected_and_fully_redacted(spark):
    def encode_packet(tag, body):
        return bytes([0xC0 | tag, 0xFF]) + len(body).to_bytes(4, "big") + body

    # The key material and the photo packet are synthetic random bytes.
    rng = random.Random(6)
    secret_key = (
        b"\x04time\x16\x03oid\x01\x00" + rng.randbytes(32) + b"\xfe" + rng.randbytes(70)
    )
    keys = {
        "openpgp_key": encode_packet(5, secret_key)
        + encode_packet(17, rng.randbytes(100_000))
        + encode_packet(7, secret_key),
        "pkcs8_key": encode_der(
            0x30,
            encode_der(2, b"\0"),
            DER_ALGORITHM_ID,
            encode_der(4, rng.randbytes(40_000)),
        ),
    }
    cases = [
        (kind, f"{'A' * prefix_length}\n", wrap_lines(encoded_key))
        for kind, key in keys.items()
        for encoded_key in (digits(key), key.hex())
        for prefix_length in (0, 33, 34, 35)
    ]
    texts = [f"{prefix}{body}, then" for _, prefix, body in cases]
    assert collect_confirmed_secrets(spark, texts) == [
        [(kind, body)] for kind, _, body in cases
    ]
    redacted_df = secret_scan.redact_secrets(documents(spark, texts)).select("text")
    assert collect_rows(redacted_df) == [
        (f"{prefix}<secret>, then",) for _, prefix, _ in cases
    ]


def test_redacts_all_secret_spans_and_preserves_other_text(spark):
    expected_by_text = {
        "é password = hunter22, then": "é <secret>, then",
        f"token={'a1' * 16}.{'b2' * 16} and AKIA{'X' * 16}": "<secret> and <secret>",
        f"{'word ' * 300_000}({wrap_lines(digits(KEYS['rsa_key']))})": f"{'word ' * 300_000}(<secret>)",
        **{text: text for text in ["the secret is out", *EDGE_CASE_TEXTS]},
    }
    doc_ids = [None, *range(len(expected_by_text) - 1)] * 2
    docs_df = documents(spark, [*expected_by_text] * 2, doc_ids)
    assert collect_rows(secret_scan.redact_secrets(docs_df)) == collect_rows(
        documents(spark, [*expected_by_text.values()] * 2, doc_ids)
    )
    assert secret_scan.redact_secrets(docs_df.limit(0)).isEmpty()
